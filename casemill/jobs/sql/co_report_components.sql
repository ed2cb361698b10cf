-- with: serious_pairs
WITH RECURSIVE
arcs AS (
    SELECT unnest([drug_a, drug_b]) AS node, unnest([drug_b, drug_a]) AS neighbour
    FROM serious_pairs
    WHERE 'unknown' NOT IN (drug_a, drug_b)
),
reached AS (
    SELECT node, node AS origin FROM arcs GROUP BY node HAVING node < min(neighbour)
    UNION
    SELECT neighbour, origin FROM reached JOIN arcs USING (node) WHERE neighbour > origin
),
components AS (SELECT node, min(origin) AS component FROM reached GROUP BY node),
degrees AS (SELECT node, count(*) AS partners FROM arcs GROUP BY node)
SELECT
    node AS active_substance,
    component,
    count(*) OVER (PARTITION BY component) AS component_size,
    partners
FROM components
JOIN degrees USING (node)
