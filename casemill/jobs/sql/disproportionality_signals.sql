-- with: known_mentions, report_reactions
WITH exposures AS (SELECT * FROM known_mentions JOIN report_reactions USING (event_id)),
by_pair AS (SELECT active_substance, reaction_name, count(*) AS a FROM exposures GROUP BY ALL),
by_substance AS (
    SELECT active_substance, count(DISTINCT event_id) AS ab FROM exposures GROUP BY ALL
),
by_reaction AS (SELECT reaction_name, count(DISTINCT event_id) AS ac FROM exposures GROUP BY ALL)
SELECT
    active_substance,
    reaction_name,
    a,
    ab - a AS b,
    ac - a AS c,
    everyone - a - b - c AS d,
    CASE WHEN c > 0 THEN (a / (a + b)) / (c / (c + d)) END AS prr,
    CASE WHEN b > 0 AND c > 0 AND d > 0 THEN (a * d) / (b * c) END AS ror,
    ror * exp(-1.96 * sqrt(1 / a + 1 / b + 1 / c + 1 / d)) AS ror_lower
FROM (SELECT *, (SELECT count(DISTINCT event_id) FROM exposures) AS everyone FROM by_pair)
JOIN by_substance USING (active_substance)
JOIN by_reaction USING (reaction_name)
WHERE a >= 3
