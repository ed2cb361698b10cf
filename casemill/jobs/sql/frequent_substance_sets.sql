-- with: known_mentions
WITH RECURSIVE
threshold AS (SELECT greatest(5, count(DISTINCT event_id) / 1000) AS n FROM known_mentions),
holdings AS (
    SELECT event_id, serious, [active_substance] AS substances FROM known_mentions
    UNION ALL
    SELECT event_id, h.serious, list_append(h.substances, active_substance)
    FROM holdings h
    JOIN known_mentions USING (event_id)
    WHERE active_substance > h.substances[-1]
    QUALIFY count(*) OVER (PARTITION BY h.substances, active_substance) >= (SELECT n FROM threshold)
)
SELECT
    substances,
    len(substances)::INT AS set_size,
    count(*) AS reports,
    count(*) FILTER (serious) AS serious_reports
FROM holdings
WHERE len(substances) > 1
GROUP BY substances
