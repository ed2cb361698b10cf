-- with: kept_reports, named_drugs
WITH incoming AS (SELECT * FROM kept_reports WHERE scope = 'staged and unseen')
SELECT id, transmission_date, serious, true AS loaded, drug_rows, reaction_rows, first_substance
FROM incoming
UNION ALL
SELECT
    id, transmission_date, serious, false,
    (SELECT count(*) FROM history_drugs WHERE event_id = e.id),
    (SELECT count(*) FROM history_reactions WHERE event_id = e.id),
    (SELECT min(active_substance) FROM named_drugs WHERE event_id = e.id)
FROM history_events e
ANTI JOIN incoming USING (id)
