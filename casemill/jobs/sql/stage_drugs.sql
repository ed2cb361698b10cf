-- with: raw_drugs
WITH incoming AS (
    SELECT * EXCLUDE (origin) FROM raw_drugs
    WHERE origin = 'bronze' AND source_file NOT IN (SELECT source_file FROM staged_drugs)
)
SELECT s.* FROM staged_drugs s
ANTI JOIN incoming i
    ON s.safetyreportid IS NOT DISTINCT FROM i.safetyreportid
    AND s.medicinalproduct IS NOT DISTINCT FROM i.medicinalproduct
    AND s.activesubstancename IS NOT DISTINCT FROM i.activesubstancename
    AND s.drugcharacterization IS NOT DISTINCT FROM i.drugcharacterization
    AND s.drugstartdate IS NOT DISTINCT FROM i.drugstartdate
    AND s.drugstructuredosagenumb IS NOT DISTINCT FROM i.drugstructuredosagenumb
UNION ALL
SELECT * FROM incoming
