-- with: data_files
SELECT file_name, file_date, page, extension FROM data_files
