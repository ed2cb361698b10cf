-- with: kept_reports, kept_drugs
WITH drugs AS (
    SELECT *, dense_rank() OVER (ORDER BY medicinal_product, active_substance) AS drug_id
    FROM kept_drugs
    WHERE scope = 'bronze'
)
SELECT
    id AS event_id, drug_id, medicinal_product, active_substance, drug_role, drug_start_date,
    dosage, transmission_date, serious, reaction_rows
FROM kept_reports r
LEFT JOIN drugs d ON d.event_id = r.id
WHERE r.scope = 'bronze'
