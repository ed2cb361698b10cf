-- with: typed_reports, staged_versions
WITH entries AS (
    SELECT source_file, report_pos, 'drug' AS kind FROM staged_drugs
    UNION ALL SELECT source_file, report_pos, 'reaction' FROM staged_reactions
),
marks AS (
    SELECT source_file, kind FROM entries
    UNION ALL SELECT source_file, 'report' FROM staged_reports
    UNION ALL SELECT source_file, 'distinct' FROM (SELECT DISTINCT * FROM staged_reports)
    UNION ALL SELECT source_file, 'current' FROM staged_versions
    UNION ALL SELECT source_file, 'invalid'
    FROM (SELECT DISTINCT * FROM typed_reports WHERE origin = 'staged' AND failures <> [])
    UNION ALL SELECT source_file, 'orphan'
    FROM entries ANTI JOIN staged_reports USING (source_file, report_pos)
)
SELECT
    source_file,
    count(*) FILTER (kind = 'report') AS report_rows,
    report_rows - count(*) FILTER (kind = 'distinct') AS repeated_rows,
    count(*) FILTER (kind = 'invalid') AS invalid_reports,
    report_rows - repeated_rows - count(*) FILTER (kind IN ('invalid', 'current'))
        AS superseded_reports,
    count(*) FILTER (kind = 'current') AS current_reports,
    count(*) FILTER (kind = 'drug') AS drug_rows,
    count(*) FILTER (kind = 'reaction') AS reaction_rows,
    count(*) FILTER (kind = 'orphan') AS orphan_rows
FROM marks
GROUP BY source_file
