-- with: reaction_names
SELECT
    r.reactionmeddrapt AS raw_name,
    reaction_name,
    count(*) AS entries,
    count(*) OVER (PARTITION BY reaction_name) AS spellings
FROM staged_reactions r
JOIN reaction_names n ON n.reactionmeddrapt IS NOT DISTINCT FROM r.reactionmeddrapt
GROUP BY 1, 2
