SELECT drug_role, count(*) AS occurrences, count(DISTINCT event_id) AS reports
FROM history_drugs
WHERE drug_role NOT IN ('suspect', 'concomitant', 'interacting', 'unknown')
GROUP BY ALL
