SELECT
    file_name,
    CASE WHEN file_name NOT LIKE '0000%' THEN try_cast(file_name[:10] AS DATE) END AS file_date,
    regexp_extract(file_name, '_(\d+)', 1)::INT AS page,
    split_part(file_name, '.', 2) AS extension,
    strlen(body) AS size,
    (file_name[:10], page, file_name) AS file_order
FROM bronze_files
WHERE regexp_full_match(file_name, '\d{4}-\d\d-\d\d_\d+\.[^.]+')
