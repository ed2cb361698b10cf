-- with: staged_versions
WITH standing AS (
    SELECT id, max(transmission_date) AS stored_date, count(*) AS n, bool_or(serious) AS was_serious
    FROM history_events
    GROUP BY id
)
SELECT
    id,
    CASE
        WHEN n IS NULL THEN 'inserted'
        WHEN stored_date IS NOT NULL AND coalesce(transmission_date < stored_date, true)
            THEN 'ignored'
        ELSE 'updated'
    END AS action,
    transmission_date AS incoming_date,
    stored_date,
    CASE WHEN action = 'ignored' THEN n ELSE 1 END AS final_rows,
    CASE WHEN action = 'ignored' THEN was_serious ELSE serious END AS final_serious
FROM staged_versions
LEFT JOIN standing USING (id)
