-- with: mentions
SELECT
    active_substance,
    date_trunc('month', transmission_date)::DATE AS month,
    count(DISTINCT event_id) AS report_count,
    count(DISTINCT event_id) FILTER (m.serious) AS serious_reports
FROM mentions m
JOIN history_events e ON e.id = m.event_id
WHERE transmission_date IS NOT NULL
GROUP BY ALL
