-- with: null_cells, orphans, repeated_ids, odd_roles
WITH checks (table_name, column_name, check_name, severity) AS (
    VALUES
        ('history_events', 'id', 'unique', 'error'),
        ('drug_ingredients', 'id', 'unique', 'error'),
        ('history_events', 'id', 'not_null', 'error'),
        ('history_events', 'transmission_date', 'not_null', 'error'),
        ('history_events', 'serious', 'not_null', 'error'),
        ('history_drugs', 'event_id', 'not_null', 'error'),
        ('history_drugs', 'drug_id', 'not_null', 'warn'),
        ('history_reactions', 'event_id', 'not_null', 'error'),
        ('history_reactions', 'reaction_name', 'not_null', 'error'),
        ('drug_ingredients', 'id', 'not_null', 'error'),
        ('drug_ingredients', 'medicinal_product', 'not_null', 'error'),
        ('drug_ingredients', 'active_substance', 'not_null', 'error'),
        ('history_drugs', 'event_id', 'relationships', 'error'),
        ('history_drugs', 'drug_id', 'relationships', 'error'),
        ('history_reactions', 'event_id', 'relationships', 'error'),
        ('history_drugs', 'drug_role', 'accepted_values', 'warn')
),
found AS (
    SELECT table_name, column_name, 'not_null' AS check_name FROM null_cells
    UNION ALL SELECT table_name, column_name, 'relationships' FROM orphans
    UNION ALL SELECT table_name, 'id', 'unique' FROM repeated_ids
    UNION ALL SELECT 'history_drugs', 'drug_role', 'accepted_values' FROM odd_roles
)
SELECT
    checks.*,
    count(found.check_name) AS failures,
    CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status
FROM checks
LEFT JOIN found USING (table_name, column_name, check_name)
GROUP BY 1, 2, 3, 4
