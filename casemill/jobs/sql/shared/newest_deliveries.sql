-- with: typed_reports
SELECT * FROM typed_reports
WHERE origin = 'feed' AND failures = []
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY transmission_date DESC NULLS LAST, try_cast(source_file AS BIGINT) DESC
) = 1
