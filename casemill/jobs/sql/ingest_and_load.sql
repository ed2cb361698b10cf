-- with: kept_reports
SELECT id, transmission_date, serious, patient_sex, drug_rows, reaction_rows, substances, fatal
FROM kept_reports
WHERE scope = 'landed'
