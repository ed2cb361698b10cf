-- with: kept_versions, kept_drugs, kept_reactions
WITH drugs AS (
    SELECT
        scope, event_id AS id, count(*) AS n,
        count(DISTINCT active_substance) AS different, min(active_substance) AS first_substance
    FROM kept_drugs
    GROUP BY ALL
),
reactions AS (
    SELECT scope, event_id AS id, count(*) AS n, bool_or(reaction_outcome = 'fatal') AS any_fatal
    FROM kept_reactions
    GROUP BY ALL
)
SELECT
    v.*,
    coalesce(drugs.n, 0) AS drug_rows,
    coalesce(different, 0) AS substances,
    first_substance,
    coalesce(reactions.n, 0) AS reaction_rows,
    coalesce(any_fatal, false) AS fatal
FROM kept_versions v
LEFT JOIN drugs USING (scope, id)
LEFT JOIN reactions USING (scope, id)
