-- with: data_files, json_files
WITH pages AS (SELECT * FROM data_files JOIN json_files USING (file_name)),
arrivals AS (
    SELECT file_name, make_timestamp(epoch_us(landed_at))::DATE AS landing_day FROM bronze_files
)
SELECT
    landing_day,
    count(*) AS files,
    count(*) FILTER (status IS NULL) AS stray_files,
    count(*) FILTER (status = 'malformed') AS malformed_files,
    count(*) FILTER (landing_day - file_date > 7) AS late_files,
    coalesce(sum(len(results)), 0)::BIGINT AS reports
FROM arrivals
LEFT JOIN pages USING (file_name)
GROUP BY ALL
