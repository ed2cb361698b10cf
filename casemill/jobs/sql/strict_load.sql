-- with: data_files, typed_reports
WITH files AS (
    SELECT
        file_name AS source_file,
        row_number() OVER (ORDER BY file_order) AS place,
        ((place + 49) // 50)::INT AS batch_no
    FROM data_files
    WHERE extension = 'json'
),
versions AS (SELECT * FROM typed_reports JOIN files USING (source_file) WHERE origin = 'bronze'),
batches AS (
    SELECT
        batch_no,
        arg_min(source_file, place) AS first_file,
        arg_max(source_file, place) AS last_file,
        CASE sign(batch_no - (SELECT min(batch_no) FROM versions WHERE failures <> []))
            WHEN 0 THEN 'failed' WHEN 1 THEN 'not_run' ELSE 'loaded'
        END AS status
    FROM files
    GROUP BY batch_no
),
winners AS (
    SELECT max(batch_no) AS batch_no
    FROM versions JOIN batches USING (batch_no)
    WHERE status = 'loaded'
    GROUP BY id
),
counts AS (
    SELECT batch_no, count(*) AS n, count(*) FILTER (failures <> []) AS invalid
    FROM versions
    GROUP BY ALL
)
SELECT
    b.*,
    CASE WHEN status <> 'not_run' THEN coalesce(n, 0) END AS reports,
    CASE WHEN status <> 'not_run' THEN coalesce(invalid, 0) END AS invalid_reports,
    (SELECT count(*) FROM winners w WHERE w.batch_no = b.batch_no) AS published_reports
FROM batches b
LEFT JOIN counts USING (batch_no)
