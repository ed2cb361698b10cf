-- with: typed_reports
SELECT * EXCLUDE (origin, safetyreportid, source_file, report_pos, version, failures)
FROM typed_reports
WHERE origin = 'staged' AND failures = []
