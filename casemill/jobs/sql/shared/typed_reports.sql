-- with: raw_reports, numbers, dates
SELECT
    origin, safetyreportid, source_file, report_pos,
    (
        source_file[:10],
        try_cast(regexp_extract(source_file, '_(\d+)', 1) AS INT),
        source_file,
        report_pos
    ) AS version,
    list_filter([
        CASE WHEN regexp_full_match(safetyreportid, ' *\d{1,18} *') IS NOT TRUE
            THEN ['safetyreportid', safetyreportid] END,
        CASE WHEN transmissiondate IS NOT NULL AND (sent.day IS NULL OR len(transmissiondate) <> 8)
            THEN ['transmissiondate', transmissiondate] END,
        CASE WHEN receivedate IS NOT NULL AND (received.day IS NULL OR len(receivedate) <> 8)
            THEN ['receivedate', receivedate] END,
        CASE WHEN patientonsetage IS NOT NULL AND ages.number IS NULL
            THEN ['patientonsetage', patientonsetage] END,
        CASE WHEN patientweight IS NOT NULL AND weights.number IS NULL
            THEN ['patientweight', patientweight] END
    ], lambda failure: failure IS NOT NULL) AS failures,
    try_cast(safetyreportid AS BIGINT) AS id,
    sent.day AS transmission_date,
    received.day AS receive_date,
    r.serious IS NOT DISTINCT FROM '1' AS serious,
    r.seriousnessdeath IS NOT DISTINCT FROM '1' AS seriousness_death,
    r.seriousnesshospitalization IS NOT DISTINCT FROM '1' AS seriousness_hospitalization,
    r.seriousnesslifethreatening IS NOT DISTINCT FROM '1' AS seriousness_life_threatening,
    r.seriousnessdisabling IS NOT DISTINCT FROM '1' AS seriousness_disabling,
    r.seriousnesscongenitalanomali IS NOT DISTINCT FROM '1' AS seriousness_congenital_anomaly,
    r.seriousnessother IS NOT DISTINCT FROM '1' AS seriousness_other,
    ages.number AS patient_onset_age,
    ['decade', 'year', 'month', 'week', 'day', 'hour'][
        list_position(['800', '801', '802', '803', '804', '805'], patientonsetageunit)
    ] AS patient_onset_age_unit,
    coalesce(['male', 'female'][list_position(['1', '2'], patientsex)], 'unknown') AS patient_sex,
    weights.number AS patient_weight
FROM raw_reports r
LEFT JOIN dates sent ON sent.raw = transmissiondate
LEFT JOIN dates received ON received.raw = receivedate
LEFT JOIN numbers ages ON ages.raw = patientonsetage
LEFT JOIN numbers weights ON weights.raw = patientweight
