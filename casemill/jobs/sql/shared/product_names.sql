-- with: raw_drugs
-- The patterns and replacements that normalize a product name, in the order they apply.
SELECT
    medicinalproduct,
    trim(medicinalproduct, ' ').lower()
        .regexp_replace('[\\/]+|\s*(,|\band\b)\s*', '\\', 'g')
        .regexp_replace('\s+(xr|er|sr|cr|dr|ir|xl|\d+\s*mg|\d+\s*ml)\s*$', '', 'g')
        .regexp_replace('[^a-z0-9\s\-\\]', '', 'g')
        .regexp_replace('\b\d+\b', '', 'g')
        .regexp_replace('\\+', '\\', 'g')
        .regexp_replace('\s+', ' ', 'g')
        .regexp_replace('^\s*-+\s*|\s*-+\s*$', '', 'g')
        .trim(' ') AS rewritten,
    coalesce(nullif(rewritten, ''), 'unknown') AS medicinal_product
FROM (SELECT DISTINCT medicinalproduct FROM raw_drugs)
