-- with: raw_reports
WITH incoming AS (
    SELECT * EXCLUDE (origin) FROM raw_reports
    WHERE origin = 'bronze' AND source_file NOT IN (SELECT source_file FROM staged_reports)
)
SELECT s.* FROM staged_reports s
ANTI JOIN incoming i USING (safetyreportid)
UNION ALL
SELECT * FROM incoming
