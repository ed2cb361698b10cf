SELECT 'history_events' AS table_name, 'id' AS column_name, id AS report_id, NULL::BIGINT AS drug_id
FROM history_events WHERE id IS NULL
UNION ALL
SELECT 'history_events', 'transmission_date', id, NULL
FROM history_events WHERE transmission_date IS NULL
UNION ALL
SELECT 'history_events', 'serious', id, NULL
FROM history_events WHERE serious IS NULL
UNION ALL
SELECT 'history_drugs', 'event_id', event_id, drug_id
FROM history_drugs WHERE event_id IS NULL
UNION ALL
SELECT 'history_drugs', 'drug_id', event_id, drug_id
FROM history_drugs WHERE drug_id IS NULL
UNION ALL
SELECT 'history_reactions', 'event_id', event_id, NULL
FROM history_reactions WHERE event_id IS NULL
UNION ALL
SELECT 'history_reactions', 'reaction_name', event_id, NULL
FROM history_reactions WHERE reaction_name IS NULL
UNION ALL
SELECT 'drug_ingredients', 'id', NULL, id
FROM drug_ingredients WHERE id IS NULL
UNION ALL
SELECT 'drug_ingredients', 'medicinal_product', NULL, id
FROM drug_ingredients WHERE medicinal_product IS NULL
UNION ALL
SELECT 'drug_ingredients', 'active_substance', NULL, id
FROM drug_ingredients WHERE active_substance IS NULL
