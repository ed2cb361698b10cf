WITH outcomes AS (
    SELECT event_id, reaction_name, min(reaction_outcome) AS outcome
    FROM history_reactions
    WHERE reaction_name <> '' AND event_id IN (SELECT id FROM history_events)
    GROUP BY ALL
)
SELECT
    reaction_name,
    count(*) AS reports,
    count(*) FILTER (outcome = 'recovered') AS recovered,
    count(*) FILTER (outcome = 'recovering') AS recovering,
    count(*) FILTER (outcome = 'not recovered') AS not_recovered,
    count(*) FILTER (outcome = 'recovered with sequelae') AS with_sequelae,
    count(*) FILTER (outcome = 'fatal') AS fatal,
    reports - recovered - recovering - not_recovered - with_sequelae - fatal AS unknown_outcome,
    fatal / nullif(reports - unknown_outcome, 0) AS fatal_share
FROM outcomes
GROUP BY reaction_name
