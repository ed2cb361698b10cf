-- with: typed_drugs, typed_reactions
SELECT safetyreportid, source_file, report_pos, 'substance' AS kind, active_substance AS name
FROM typed_drugs WHERE origin = 'staged'
UNION ALL
SELECT safetyreportid, source_file, report_pos, 'reaction', reaction_name
FROM typed_reactions WHERE origin = 'staged' AND reaction_name <> ''
