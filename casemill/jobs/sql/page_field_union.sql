-- with: page_reports
SELECT
    regexp_replace(fullkey[3:], '\[\d+\]', '', 'g') AS field_path,
    count(DISTINCT source_file) AS files,
    count(DISTINCT (source_file, report_pos)) AS reports,
    min(file_date) AS first_file_date,
    max(file_date) AS last_file_date
FROM page_reports, json_tree(report)
WHERE type NOT IN ('OBJECT', 'ARRAY', 'NULL')
GROUP BY ALL
