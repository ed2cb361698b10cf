-- with: known_mentions, report_reactions
WITH patients AS (
    SELECT id, receive_date, patient_sex, patient_onset_age, patient_onset_age_unit
    FROM history_events
    GROUP BY 1, 2, 3, 4, 5
    QUALIFY count(*) OVER (PARTITION BY id) = 1
),
drugs AS (
    SELECT event_id AS id, list_sort(list(active_substance)) AS substances
    FROM known_mentions
    GROUP BY ALL
),
terms AS (
    SELECT event_id AS id, list_sort(list(reaction_name)) AS reactions
    FROM report_reactions
    GROUP BY ALL
)
SELECT id, min(id) OVER same AS case_id, count(*) OVER same AS case_reports
FROM (SELECT * FROM patients WHERE COLUMNS(*) IS NOT NULL)
JOIN drugs USING (id)
JOIN terms USING (id)
WINDOW same AS (
    PARTITION BY
        receive_date, patient_sex, patient_onset_age, patient_onset_age_unit, substances, reactions
)
QUALIFY case_reports > 1
