-- with: typed_reactions
SELECT event_id, reaction_name, min(reaction_outcome) AS reaction_outcome
FROM typed_reactions
WHERE origin = 'staged'
GROUP BY ALL
