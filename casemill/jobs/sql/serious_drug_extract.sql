-- with: named_drugs
SELECT
    event_id, drug_id, medicinal_product, active_substance, drug_role, dosage, dosage_unit,
    transmission_date, seriousness_death, patient_sex
FROM named_drugs
JOIN history_events ON id = event_id
WHERE serious
