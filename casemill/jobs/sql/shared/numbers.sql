-- with: raw_reports, raw_drugs
SELECT raw, try_cast(trim(raw, ' ') AS FLOAT) AS number
FROM (
    SELECT unnest([patientonsetage, patientweight]) AS raw FROM raw_reports
    UNION SELECT unnest([drugstructuredosagenumb, drugcumulativedosagenumb]) FROM raw_drugs
)
WHERE regexp_full_match(raw, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AND isfinite(number)
