-- with: staged_versions, kept_drugs, extended_dimension
SELECT * FROM history_drugs ANTI JOIN staged_versions ON id = event_id
UNION ALL
SELECT
    event_id, id, drug_role, drug_start_date, drug_end_date,
    dosage, dosage_unit, cumulative_dosage, cumulative_dosage_unit
FROM kept_drugs
JOIN extended_dimension USING (medicinal_product, active_substance)
WHERE scope = 'staged'
