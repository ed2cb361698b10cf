WITH drugs AS (SELECT DISTINCT event_id, drug_id FROM history_drugs)
SELECT a.event_id, a.drug_id AS drug_id_a, b.drug_id AS drug_id_b
FROM drugs a
JOIN drugs b ON a.event_id = b.event_id AND a.drug_id < b.drug_id
