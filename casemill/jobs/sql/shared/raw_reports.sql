-- with: nested_reports
SELECT 'staged' AS origin, * FROM staged_reports
UNION ALL
SELECT
    origin,
    report ->> 'safetyreportid',
    report ->> 'transmissiondate',
    report ->> 'receivedate',
    report ->> 'serious',
    report ->> 'seriousnessdeath',
    report ->> 'seriousnesshospitalization',
    report ->> 'seriousnesslifethreatening',
    report ->> 'seriousnessdisabling',
    report ->> 'seriousnesscongenitalanomali',
    report ->> 'seriousnessother',
    report ->> '$.patient.patientonsetage',
    report ->> '$.patient.patientonsetageunit',
    report ->> '$.patient.patientsex',
    report ->> '$.patient.patientweight',
    source_file,
    report_pos
FROM nested_reports
