-- with: numbers, dose_units
SELECT dose_kind, raw_amount, raw_unit, number AS amount, unit, count(*) AS entries
FROM (
    SELECT 'structure', drugstructuredosagenumb, drugstructuredosageunit FROM staged_drugs
    UNION ALL
    SELECT 'cumulative', drugcumulativedosagenumb, drugcumulativedosageunit FROM staged_drugs
) AS doses (dose_kind, raw_amount, raw_unit)
LEFT JOIN numbers ON raw = raw_amount
LEFT JOIN dose_units ON code = raw_unit
GROUP BY ALL
