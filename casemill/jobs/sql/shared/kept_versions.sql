-- with: typed_reports, pending_files
-- The version of each report that is kept, for every scope of input that some job loads.
WITH valid AS (SELECT * EXCLUDE (failures) FROM typed_reports WHERE failures = []),
offered AS (
    SELECT origin AS scope, * FROM valid WHERE origin <> 'feed'
    UNION ALL
    SELECT 'after cursor', * FROM valid
    WHERE origin = 'bronze' AND source_file IN (SELECT file_name FROM pending_files)
    UNION ALL
    SELECT 'staged and unseen', * FROM valid
    WHERE origin = 'staged'
        OR origin = 'bronze' AND source_file NOT IN (SELECT source_file FROM staged_reports)
)
SELECT * FROM offered
QUALIFY row_number() OVER (PARTITION BY scope, id ORDER BY version DESC) = 1
