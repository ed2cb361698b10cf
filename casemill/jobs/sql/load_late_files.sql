-- with: kept_reports
WITH valid AS (
    SELECT
        id, origin, source_file,
        origin = 'bronze' AND source_file NOT IN (SELECT file_name FROM pending_files) AS is_late
    FROM typed_reports
    WHERE failures = [] AND (
        origin = 'staged'
        OR origin = 'bronze' AND source_file NOT IN (SELECT source_file FROM staged_reports)
    )
),
arrivals AS (
    SELECT id, list(source_file) FILTER (is_late) AS late_files, bool_or(NOT is_late) AS came_before
    FROM valid
    GROUP BY id
)
SELECT
    id, source_file, transmission_date, serious, drug_rows, reaction_rows,
    CASE
        WHEN late_files IS NULL THEN NULL
        WHEN NOT list_contains(late_files, source_file) THEN 'ignored'
        WHEN came_before OR id IN (SELECT id FROM history_events) THEN 'updated'
        ELSE 'inserted'
    END AS late_action
FROM kept_reports
JOIN arrivals USING (id)
WHERE scope = 'staged and unseen'
