-- with: staged_versions, typed_reports
WITH counts AS (
    SELECT id, count(DISTINCT version) AS versions
    FROM typed_reports
    WHERE origin = 'staged' AND failures = []
    GROUP BY id
)
SELECT id, source_file, report_pos, transmission_date, serious, versions
FROM staged_versions
JOIN counts USING (id)
