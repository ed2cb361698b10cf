SELECT
    id,
    patient_sex,
    patient_onset_age::DOUBLE AS age,
    CASE patient_onset_age_unit
        WHEN 'decade' THEN age * 10
        WHEN 'year' THEN age
        WHEN 'month' THEN age / 12
        WHEN 'week' THEN age * 7 / 365.25
        WHEN 'day' THEN age / 365.25
        WHEN 'hour' THEN age / 8766
    END AS converted,
    CASE WHEN converted BETWEEN 0 AND 120 THEN converted END AS years
FROM history_events
