-- with: kept_reports, kept_reactions
SELECT id AS event_id, reaction_name, reaction_outcome, source_file, serious, drug_rows
FROM kept_reports r
LEFT JOIN kept_reactions k ON k.scope = r.scope AND k.event_id = r.id
WHERE r.scope = 'bronze'
