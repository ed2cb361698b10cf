-- with: feed_mentions
SELECT active_substance, count(*) AS total_reports, count(*) FILTER (serious) AS serious_reports
FROM feed_mentions
GROUP BY ALL
