-- with: pending_files
SELECT
    ((place + 49) // 50)::INT AS batch_no,
    count(*)::INT AS files,
    sum(size)::BIGINT AS total_bytes,
    arg_min(file_name, place) AS first_file,
    arg_max(file_name, place) AS cursor_after
FROM pending_files
GROUP BY ALL
