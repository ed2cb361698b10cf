-- with: named_drugs
WITH spans AS (
    SELECT DISTINCT
        event_id, active_substance, drug_start_date, drug_end_date - drug_start_date AS days
    FROM named_drugs
    WHERE event_id IS NOT NULL AND days IS NOT NULL
)
SELECT
    active_substance,
    count(*) FILTER (days >= 0) AS courses,
    count(*) FILTER (days < 0) AS reversed_courses,
    avg(days) FILTER (days >= 0) AS mean_days,
    (list(days ORDER BY days) FILTER (days >= 0))[(courses + 1) // 2]::INT AS median_days,
    (list(days ORDER BY days) FILTER (days >= 0))[(9 * courses + 9) // 10]::INT AS p90_days
FROM spans
GROUP BY active_substance
