-- with: typed_reactions, kept_versions
SELECT scope, event_id, reaction_name, min(reaction_outcome) AS reaction_outcome
FROM typed_reactions
JOIN kept_versions USING (origin, safetyreportid, source_file, report_pos)
GROUP BY ALL
