SELECT
    *,
    try_strptime(transmissiondate, '%Y%m%d')::DATE AS file_date,
    row_number() OVER (PARTITION BY transmissiondate ORDER BY feed_seq) - 1 AS place,
    (place // 100)::INT AS page,
    (place % 100)::INT AS report_pos
FROM feed_reports
WHERE regexp_full_match(transmissiondate, '\d{8}')
    AND file_date BETWEEN DATE '2024-01-01' AND DATE '2026-06-30'
