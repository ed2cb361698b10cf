-- with: raw_reactions, reaction_names
SELECT
    origin, safetyreportid, source_file, report_pos,
    try_cast(safetyreportid AS BIGINT) AS event_id,
    reaction_name,
    coalesce(
        ['recovered', 'recovering', 'not recovered', 'recovered with sequelae', 'fatal'][
            try_cast(regexp_extract(reactionoutcome, '^ *0*([1-5]) *$', 1) AS INT)
        ],
        'unknown'
    ) AS reaction_outcome
FROM raw_reactions r
JOIN reaction_names n ON n.reactionmeddrapt IS NOT DISTINCT FROM r.reactionmeddrapt
WHERE regexp_full_match(safetyreportid, ' *\d{1,18} *')
