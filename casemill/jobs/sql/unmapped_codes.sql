WITH cells AS (
    SELECT source_file, field_name, raw_value FROM (
        UNPIVOT staged_reports ON COLUMNS('^serious|ageunit$|sex$')
        INTO NAME field_name VALUE raw_value
    )
    UNION ALL
    SELECT source_file, field_name, raw_value FROM (
        UNPIVOT staged_drugs ON COLUMNS('characterization$|unit$')
        INTO NAME field_name VALUE raw_value
    )
    UNION ALL
    SELECT source_file, 'reactionoutcome', reactionoutcome FROM staged_reactions
)
SELECT field_name, raw_value, count(*) AS entries, count(DISTINCT source_file) AS files
FROM cells
WHERE NOT CASE
    WHEN field_name = 'reactionoutcome' THEN regexp_full_match(raw_value, ' *0*[1-5] *')
    WHEN field_name = 'patientonsetageunit' THEN regexp_full_match(raw_value, '80[0-5]')
    WHEN field_name = 'drugcharacterization' THEN regexp_full_match(raw_value, '[1-3]')
    WHEN field_name LIKE '%dosageunit' THEN regexp_full_match(raw_value, '00[1-4]')
    ELSE raw_value IN ('1', '2')
END
GROUP BY ALL
