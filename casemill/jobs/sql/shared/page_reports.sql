-- with: data_files, json_files
SELECT
    file_name AS source_file,
    file_date,
    unnest(range(len(results)))::INT AS report_pos,
    unnest(results) AS report
FROM data_files
JOIN json_files USING (file_name)
