-- with: known_mentions, report_reactions
WITH dated AS (
    SELECT id AS event_id, date_trunc('month', min(transmission_date))::DATE AS sent
    FROM history_events
    GROUP BY id
),
exposures AS (
    SELECT * FROM known_mentions JOIN report_reactions USING (event_id) JOIN dated USING (event_id)
),
known AS (SELECT * FROM exposures JOIN (SELECT DISTINCT sent AS month FROM dated) ON sent <= month),
by_pair AS (
    SELECT active_substance, reaction_name, month, count(*) AS a
    FROM known
    GROUP BY ALL
    HAVING a >= 3
),
cells AS (
    SELECT *, ab - a AS b, ac - a AS c, everyone - a - b - c AS d
    FROM by_pair
    JOIN (SELECT active_substance, month, count(DISTINCT event_id) AS ab FROM known GROUP BY ALL)
        USING (active_substance, month)
    JOIN (SELECT reaction_name, month, count(DISTINCT event_id) AS ac FROM known GROUP BY ALL)
        USING (reaction_name, month)
    JOIN (SELECT month, count(DISTINCT event_id) AS everyone FROM known GROUP BY ALL) USING (month)
)
SELECT
    active_substance,
    reaction_name,
    month,
    a AS reports,
    (a * d) / (b * c) * exp(-1.96 * sqrt(1 / a + 1 / b + 1 / c + 1 / d)) AS ror_lower
FROM cells
WHERE least(b, c, d) > 0 AND ror_lower > 1
QUALIFY month = min(month) OVER (PARTITION BY active_substance, reaction_name)
