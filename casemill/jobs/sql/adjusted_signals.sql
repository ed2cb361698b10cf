-- with: known_mentions, report_reactions, patient_ages
WITH strata AS (
    SELECT id AS event_id, concat(min(patient_sex), min(years) >= 18, min(years) >= 65) AS stratum
    FROM patient_ages
    GROUP BY id
),
exposures AS (
    SELECT event_id, active_substance, reaction_name, unnest([stratum, 'all']) AS stratum
    FROM known_mentions JOIN report_reactions USING (event_id) JOIN strata USING (event_id)
),
by_pair AS (
    SELECT active_substance, reaction_name, stratum, count(*) AS n FROM exposures GROUP BY ALL
),
cells AS (
    SELECT *, coalesce(n, 0) AS a, ab - a AS b, ac - a AS c, everyone - a - b - c AS d
    FROM (SELECT active_substance, reaction_name FROM by_pair WHERE stratum = 'all' AND n >= 3)
    JOIN (SELECT active_substance, stratum, count(DISTINCT event_id) ab FROM exposures GROUP BY ALL)
        USING (active_substance)
    JOIN (SELECT reaction_name, stratum, count(DISTINCT event_id) ac FROM exposures GROUP BY ALL)
        USING (reaction_name, stratum)
    JOIN (SELECT stratum, count(DISTINCT event_id) everyone FROM exposures GROUP BY ALL)
        USING (stratum)
    LEFT JOIN by_pair USING (active_substance, reaction_name, stratum)
)
SELECT
    active_substance,
    reaction_name,
    max(a) AS reports,
    max(a * d / nullif(b * c, 0)) FILTER (stratum = 'all') AS crude_ror,
    sum(a * d / everyone) FILTER (stratum <> 'all')
        / nullif(sum(b * c / everyone) FILTER (stratum <> 'all'), 0) AS adjusted_ror
FROM cells
GROUP BY ALL
