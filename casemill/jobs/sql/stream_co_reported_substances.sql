-- with: feed_mentions
SELECT a.active_substance AS drug_a, b.active_substance AS drug_b, count(*) AS co_reported_events
FROM feed_mentions a
JOIN feed_mentions b ON a.id = b.id AND a.active_substance < b.active_substance
WHERE a.serious
GROUP BY ALL
