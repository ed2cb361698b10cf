-- with: data_files, json_files
WITH present AS (
    SELECT file_date, page, bool_or(status <> 'malformed') AS readable
    FROM data_files JOIN json_files USING (file_name)
    WHERE file_date IS NOT NULL
    GROUP BY ALL
),
expected AS (SELECT file_date, unnest(range(max(page) + 1))::INT AS page FROM present GROUP BY 1)
SELECT file_date, page, CASE WHEN readable IS NULL THEN 'missing' ELSE 'malformed' END AS reason
FROM expected
LEFT JOIN present USING (file_date, page)
WHERE readable IS NOT TRUE
