-- with: nested_reports
SELECT 'staged' AS origin, * FROM staged_drugs
UNION ALL
SELECT
    origin,
    safetyreportid,
    entry ->> 'medicinalproduct',
    entry ->> '$.activesubstance.activesubstancename',
    entry ->> 'drugcharacterization',
    entry ->> 'drugstartdate',
    entry ->> 'drugenddate',
    entry ->> 'drugstructuredosagenumb',
    entry ->> 'drugstructuredosageunit',
    entry ->> 'drugcumulativedosagenumb',
    entry ->> 'drugcumulativedosageunit',
    source_file,
    report_pos
FROM (
    SELECT *, unnest(json_extract(report, '$.patient.drug[*]')) AS entry
    FROM (SELECT *, report ->> 'safetyreportid' AS safetyreportid FROM nested_reports)
)
