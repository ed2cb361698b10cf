-- with: typed_reports, staged_names
WITH versions AS (
    SELECT DISTINCT
        id, safetyreportid, source_file, report_pos,
        rank() OVER (PARTITION BY id ORDER BY version DESC) = 1 AS is_current
    FROM typed_reports
    WHERE origin = 'staged' AND failures = []
)
SELECT id, kind, name, count(*) AS stale_rows
FROM staged_names
JOIN versions USING (safetyreportid, source_file, report_pos)
GROUP BY ALL
HAVING NOT bool_or(is_current)
