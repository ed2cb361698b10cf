WITH spans AS (SELECT *, transmission_date - receive_date AS days FROM history_events)
SELECT
    date_trunc('month', transmission_date)::DATE AS month,
    serious,
    count(*) FILTER (days >= 0) AS report_rows,
    count(*) FILTER (days < 0) AS negative_rows,
    avg(days) FILTER (days >= 0) AS mean_days,
    (list(days ORDER BY days) FILTER (days >= 0))[(report_rows + 1) // 2]::INT AS median_days,
    (list(days ORDER BY days) FILTER (days >= 0))[(9 * report_rows + 9) // 10]::INT AS p90_days,
    max(days) FILTER (days >= 0)::INT AS max_days
FROM spans
WHERE days IS NOT NULL
GROUP BY 1, 2
