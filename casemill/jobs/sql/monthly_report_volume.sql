SELECT date_trunc('month', transmission_date)::DATE AS month, count(*) AS report_count
FROM history_events
GROUP BY ALL
ORDER BY month NULLS LAST
