-- with: nested_reports
SELECT 'staged' AS origin, * FROM staged_reactions
UNION ALL
SELECT
    origin,
    safetyreportid,
    entry ->> 'reactionmeddrapt',
    entry ->> 'reactionoutcome',
    source_file,
    report_pos
FROM (
    SELECT *, unnest(json_extract(report, '$.patient.reaction[*]')) AS entry
    FROM (SELECT *, report ->> 'safetyreportid' AS safetyreportid FROM nested_reports)
)
