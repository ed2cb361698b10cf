SELECT id AS event_id, bool_or(serious) AS serious
FROM history_events
WHERE id IS NOT NULL
GROUP BY id
