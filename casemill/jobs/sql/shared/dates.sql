-- with: raw_reports, raw_drugs
SELECT raw, try_strptime(rpad(raw, 8, '01'), '%Y%m%d')::DATE AS day
FROM (
    SELECT unnest([transmissiondate, receivedate]) AS raw FROM raw_reports
    UNION SELECT unnest([drugstartdate, drugenddate]) FROM raw_drugs
)
WHERE regexp_full_match(raw, '\d{4}|\d{6}|\d{8}') AND raw NOT LIKE '0000%' AND day IS NOT NULL
