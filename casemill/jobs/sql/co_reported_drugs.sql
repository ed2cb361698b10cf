-- with: reports, named_drugs
WITH drugs AS (
    SELECT DISTINCT event_id, drug_id, active_substance
    FROM named_drugs JOIN reports USING (event_id)
    WHERE serious
)
SELECT
    a.active_substance AS drug_a,
    b.active_substance AS drug_b,
    count(DISTINCT a.event_id) AS co_reported_events
FROM drugs a
JOIN drugs b ON a.event_id = b.event_id AND a.drug_id < b.drug_id
GROUP BY ALL
ORDER BY co_reported_events DESC, drug_a, drug_b
LIMIT 20
