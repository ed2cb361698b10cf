-- with: dates
SELECT field_name, raw_value, day AS parsed_date, count(*) AS entries
FROM (
    SELECT 'drugstartdate' AS field_name, drugstartdate AS raw_value FROM staged_drugs
    UNION ALL SELECT 'drugenddate', drugenddate FROM staged_drugs
)
LEFT JOIN dates ON raw = raw_value
GROUP BY ALL
