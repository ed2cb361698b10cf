-- with: typed_drugs
SELECT
    event_id, medicinal_product, active_substance, drug_role, drug_start_date, dosage,
    count(*) AS entries,
    count(DISTINCT (drug_end_date, dosage_unit, cumulative_dosage, cumulative_dosage_unit))
        AS variants,
    count(DISTINCT dosage_unit) > 1 AS unit_conflict
FROM typed_drugs
WHERE origin = 'staged'
GROUP BY ALL
HAVING variants > 1
