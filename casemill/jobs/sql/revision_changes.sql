-- with: staged_versions, staged_names, reports, mentions, report_reactions
WITH old_names AS (
    SELECT event_id AS id, 'substance' AS kind, active_substance AS name FROM mentions
    UNION ALL SELECT event_id, 'reaction', reaction_name FROM report_reactions
),
new_names AS (
    SELECT id, kind, name
    FROM staged_names JOIN staged_versions USING (safetyreportid, source_file, report_pos)
),
added AS (SELECT * FROM new_names EXCEPT SELECT * FROM old_names),
removed AS (SELECT * FROM old_names EXCEPT SELECT * FROM new_names)
SELECT
    v.id,
    r.serious AS was_serious,
    v.serious AS is_serious,
    (SELECT count(*) FROM added WHERE id = v.id AND kind = 'substance')::INT
        AS substances_added,
    (SELECT count(*) FROM removed WHERE id = v.id AND kind = 'substance')::INT
        AS substances_removed,
    (SELECT count(*) FROM added WHERE id = v.id AND kind = 'reaction')::INT
        AS reactions_added,
    (SELECT count(*) FROM removed WHERE id = v.id AND kind = 'reaction')::INT
        AS reactions_removed
FROM staged_versions v
JOIN reports r ON r.event_id = v.id
