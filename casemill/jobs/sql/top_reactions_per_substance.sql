-- with: mentions, report_reactions
WITH together AS (
    SELECT active_substance, reaction_name, count(*) AS n
    FROM mentions JOIN report_reactions USING (event_id)
    GROUP BY ALL
),
totals AS (SELECT active_substance, count(*) AS total FROM mentions GROUP BY ALL)
SELECT
    active_substance,
    reaction_name,
    row_number() OVER (
        PARTITION BY active_substance ORDER BY n DESC, reaction_name
    )::INT AS reaction_rank,
    n AS reports,
    n / total AS share
FROM together
JOIN totals USING (active_substance)
QUALIFY reaction_rank <= 20
