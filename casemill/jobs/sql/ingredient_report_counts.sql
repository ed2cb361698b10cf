-- with: mentions
WITH parts AS (
    SELECT DISTINCT * EXCLUDE (part), trim(part, ' ') AS ingredient
    FROM (SELECT *, unnest(string_split(active_substance, '\')) AS part FROM mentions)
    WHERE ingredient <> ''
),
sized AS (SELECT *, count(*) OVER (PARTITION BY event_id, active_substance) AS size FROM parts)
SELECT
    ingredient,
    count(DISTINCT event_id) AS total_reports,
    count(DISTINCT event_id) FILTER (serious) AS serious_reports,
    total_reports - count(DISTINCT event_id) FILTER (size = 1) AS combination_only_reports
FROM sized
GROUP BY ingredient
