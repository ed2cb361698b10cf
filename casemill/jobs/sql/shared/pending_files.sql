-- with: data_files, load_cursor
SELECT *, row_number() OVER (ORDER BY file_order) AS place
FROM data_files
ANTI JOIN load_cursor ON file_order <= reached
