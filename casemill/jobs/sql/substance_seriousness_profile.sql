-- with: named_drugs
SELECT
    active_substance,
    count(DISTINCT id) AS total_reports,
    count(DISTINCT id) FILTER (drug_role = 'suspect') AS suspect_reports,
    count(DISTINCT id) FILTER (serious) AS serious_reports,
    count(DISTINCT id) FILTER (seriousness_death) AS death_reports,
    count(DISTINCT id) FILTER (seriousness_hospitalization) AS hospitalization_reports,
    count(DISTINCT id) FILTER (seriousness_life_threatening) AS life_threatening_reports,
    count(DISTINCT id) FILTER (seriousness_disabling) AS disabling_reports,
    count(DISTINCT id) FILTER (seriousness_congenital_anomaly) AS congenital_anomaly_reports,
    count(DISTINCT id) FILTER (seriousness_other) AS other_reports
FROM named_drugs
JOIN history_events ON id = event_id
GROUP BY ALL
