-- with: named_drugs, report_reactions
WITH heads AS (
    SELECT id, max(transmission_date) AS transmission_date, bool_or(serious) AS serious
    FROM history_events
    WHERE id IS NOT NULL
    GROUP BY id
),
drugs AS (
    SELECT
        event_id AS id,
        list(DISTINCT active_substance) AS named,
        list(DISTINCT active_substance) FILTER (drug_role = 'suspect') AS suspected
    FROM named_drugs
    GROUP BY ALL
),
terms AS (SELECT event_id AS id, list(reaction_name) AS listed FROM report_reactions GROUP BY ALL)
SELECT
    heads.*,
    list_sort(coalesce(named, [])) AS substances,
    list_sort(coalesce(suspected, [])) AS suspect_substances,
    list_sort(coalesce(listed, [])) AS reactions
FROM heads
LEFT JOIN drugs USING (id)
LEFT JOIN terms USING (id)
