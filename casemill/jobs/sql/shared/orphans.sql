SELECT 'history_drugs' AS table_name, 'event_id' AS column_name, event_id AS orphan_key
FROM history_drugs ANTI JOIN history_events ON id = event_id WHERE event_id IS NOT NULL
UNION ALL
SELECT 'history_drugs', 'drug_id', drug_id
FROM history_drugs ANTI JOIN drug_ingredients ON id = drug_id WHERE drug_id IS NOT NULL
UNION ALL
SELECT 'history_reactions', 'event_id', event_id
FROM history_reactions ANTI JOIN history_events ON id = event_id WHERE event_id IS NOT NULL
