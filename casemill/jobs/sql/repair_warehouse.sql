WITH sound AS (SELECT id FROM history_events WHERE id IS NOT NULL AND transmission_date IS NOT NULL),
judged AS (
    SELECT
        'history_events' AS table_name,
        id AS report_id,
        CASE
            WHEN id IS NULL OR transmission_date IS NULL OR serious IS NULL THEN 'not_null'
            WHEN row_number() OVER (
                PARTITION BY id ORDER BY serious IS NULL, transmission_date DESC NULLS LAST
            ) > 1 THEN 'unique'
            ELSE 'kept'
        END AS outcome,
        transmission_date AS sent
    FROM history_events
    UNION ALL
    SELECT
        'history_drugs',
        event_id,
        CASE
            WHEN event_id IS NULL THEN 'not_null'
            WHEN event_id NOT IN (SELECT id FROM sound) THEN 'relationships'
            WHEN drug_id IS NOT NULL AND drug_id NOT IN (SELECT id FROM drug_ingredients)
                THEN 'relationships'
            ELSE 'kept'
        END,
        NULL
    FROM history_drugs
    UNION ALL
    SELECT
        'history_reactions',
        event_id,
        CASE
            WHEN event_id IS NULL OR reaction_name IS NULL THEN 'not_null'
            WHEN event_id NOT IN (SELECT id FROM sound) THEN 'relationships'
            ELSE 'kept'
        END,
        NULL
    FROM history_reactions
)
SELECT table_name, report_id, outcome, count(*) AS row_count, max(sent) AS transmission_date
FROM judged
GROUP BY ALL
