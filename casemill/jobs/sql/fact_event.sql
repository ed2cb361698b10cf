-- with: staged_versions
SELECT * FROM history_events ANTI JOIN staged_versions USING (id)
UNION ALL
SELECT * EXCLUDE (origin, safetyreportid, source_file, report_pos, version) FROM staged_versions
