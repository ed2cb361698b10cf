-- with: reports, named_drugs
SELECT DISTINCT event_id, active_substance, serious
FROM named_drugs
JOIN reports USING (event_id)
