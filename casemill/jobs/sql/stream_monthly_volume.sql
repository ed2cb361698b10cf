-- with: staged_versions
SELECT
    date_trunc('month', transmission_date)::DATE AS month,
    count(*) AS report_count,
    count(*) FILTER (serious) AS serious_reports
FROM staged_versions
GROUP BY ALL
