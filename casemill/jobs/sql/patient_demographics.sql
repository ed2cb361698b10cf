-- with: mentions, patient_ages
SELECT
    active_substance,
    patient_sex,
    (floor(years / 10) * 10)::INT AS age_band,
    count(DISTINCT id) AS reports,
    count(DISTINCT id) FILTER (serious) AS serious_reports
FROM mentions
JOIN patient_ages ON id = event_id
GROUP BY ALL
