-- with: feed_mentions
SELECT
    active_substance,
    count(*) AS total_reports,
    count(*) FILTER (serious) AS serious_reports,
    floor(serious_reports * 1000 / total_reports + 0.5) / 10 AS serious_pct
FROM feed_mentions
GROUP BY active_substance
ORDER BY total_reports DESC, active_substance
LIMIT 20
