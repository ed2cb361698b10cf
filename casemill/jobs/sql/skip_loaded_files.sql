-- with: data_files, load_cursor
SELECT
    file_name, file_date, page,
    EXISTS (SELECT 1 FROM load_cursor WHERE file_order <= reached) AS behind_cursor
FROM data_files
WHERE extension = 'json' AND file_name NOT IN (SELECT source_file FROM staged_reports)
