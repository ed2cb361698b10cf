-- with: raw_drugs
-- The patterns and replacements that normalize a substance name, in the order they apply.
SELECT
    activesubstancename,
    trim(activesubstancename, ' ').lower()
        .regexp_replace('[\\/]+|\s*(,|\band\b)\s*', '\\', 'g')
        .regexp_replace('\b\d+\b', '', 'g')
        .regexp_replace('\\+', '\\', 'g')
        .trim(' ') AS rewritten,
    coalesce(nullif(rewritten, ''), 'unknown') AS active_substance
FROM (SELECT DISTINCT activesubstancename FROM raw_drugs)
