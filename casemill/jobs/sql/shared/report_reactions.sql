-- with: reports
SELECT DISTINCT event_id, reaction_name
FROM history_reactions
JOIN reports USING (event_id)
WHERE reaction_name <> ''
