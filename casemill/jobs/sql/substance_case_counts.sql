-- with: mentions, duplicate_cases
SELECT active_substance, count(*) AS reports, count(DISTINCT coalesce(case_id, event_id)) AS cases
FROM mentions
LEFT JOIN duplicate_cases ON id = event_id
GROUP BY ALL
