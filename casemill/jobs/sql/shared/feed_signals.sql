-- with: feed_mentions, typed_reactions
WITH terms AS (
    SELECT DISTINCT id, reaction_name
    FROM newest_deliveries
    JOIN typed_reactions USING (origin, source_file)
    WHERE reaction_name <> ''
),
exposures AS (SELECT * FROM feed_mentions JOIN terms USING (id) WHERE active_substance <> 'unknown')
SELECT
    active_substance,
    reaction_name,
    a,
    ab - a AS b,
    ac - a AS c,
    everyone - a - b - c AS d,
    (a * d) / (b * c) AS ror,
    ror * exp(-1.96 * sqrt(1 / a + 1 / b + 1 / c + 1 / d)) AS ror_lower
FROM (
    SELECT
        active_substance, reaction_name, count(*) AS a,
        (SELECT count(DISTINCT id) FROM exposures) AS everyone
    FROM exposures
    GROUP BY active_substance, reaction_name
)
JOIN (SELECT active_substance, count(DISTINCT id) AS ab FROM exposures GROUP BY ALL)
    USING (active_substance)
JOIN (SELECT reaction_name, count(DISTINCT id) AS ac FROM exposures GROUP BY ALL)
    USING (reaction_name)
WHERE a >= 3 AND least(b, c, d) > 0 AND ror_lower > 1
