-- with: raw_reactions
WITH incoming AS (
    SELECT * EXCLUDE (origin) FROM raw_reactions
    WHERE origin = 'bronze' AND source_file NOT IN (SELECT source_file FROM staged_reactions)
)
SELECT s.* FROM staged_reactions s
ANTI JOIN incoming i
    ON s.safetyreportid IS NOT DISTINCT FROM i.safetyreportid
    AND s.reactionmeddrapt IS NOT DISTINCT FROM i.reactionmeddrapt
    AND s.reactionoutcome IS NOT DISTINCT FROM i.reactionoutcome
UNION ALL
SELECT * FROM incoming
