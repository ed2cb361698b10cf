SELECT (last_file[:10], regexp_extract(last_file, '_(\d+)', 1)::INT, last_file) AS reached
FROM load_cursors
WHERE cursor_name = 'load' AND last_file IS NOT NULL
