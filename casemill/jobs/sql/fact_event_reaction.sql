-- with: staged_versions, kept_reactions
SELECT * FROM history_reactions ANTI JOIN staged_versions ON id = event_id
UNION ALL
SELECT * EXCLUDE (scope) FROM kept_reactions WHERE scope = 'staged'
