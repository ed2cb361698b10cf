SELECT
    'history_events' AS table_name, id, count(*) AS occurrences, count(DISTINCT t) AS distinct_rows
FROM history_events t WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'drug_ingredients', id, count(*), count(DISTINCT t)
FROM drug_ingredients t WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
