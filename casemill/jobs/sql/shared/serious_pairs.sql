-- with: mentions
SELECT a.active_substance AS drug_a, b.active_substance AS drug_b, count(*) AS co_reported_events
FROM mentions a
JOIN mentions b ON a.event_id = b.event_id AND a.active_substance < b.active_substance
WHERE a.serious
GROUP BY ALL
