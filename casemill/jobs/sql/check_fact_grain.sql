WITH keys AS (
    SELECT 'history_drugs' AS table_name, event_id, count(*) AS n
    FROM history_drugs
    GROUP BY event_id, drug_id, drug_role, drug_start_date, dosage
    UNION ALL
    SELECT 'history_reactions', event_id, count(*)
    FROM history_reactions
    GROUP BY event_id, reaction_name
)
SELECT table_name, event_id, count(*) AS broken_keys, sum(n - 1)::BIGINT AS surplus_rows
FROM keys
WHERE n > 1
GROUP BY ALL
