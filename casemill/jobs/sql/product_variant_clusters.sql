-- with: staged_name_counts
WITH RECURSIVE
products AS (
    SELECT * FROM staged_name_counts WHERE 'unknown' NOT IN (active_substance, medicinal_product)
),
reached AS (
    SELECT *, medicinal_product AS variant, entries AS variant_entries FROM products
    UNION
    SELECT active_substance, r.medicinal_product, r.entries, p.medicinal_product, p.entries
    FROM reached r
    JOIN products p USING (active_substance)
    WHERE CASE
        WHEN abs(len(variant) - len(p.medicinal_product)) <= 1 AND variant <> p.medicinal_product
        THEN levenshtein(variant, p.medicinal_product) = 1
    END
)
SELECT
    active_substance,
    medicinal_product,
    entries,
    first(variant ORDER BY variant_entries DESC, variant) AS canonical_product,
    count(*) AS cluster_size
FROM reached
GROUP BY ALL
