-- with: typed_drugs
SELECT * FROM drug_ingredients
UNION ALL
SELECT
    (SELECT coalesce(max(id), 0) FROM drug_ingredients)
        + row_number() OVER (ORDER BY medicinal_product, active_substance),
    *
FROM (
    SELECT medicinal_product, active_substance FROM typed_drugs WHERE origin = 'staged'
    EXCEPT SELECT medicinal_product, active_substance FROM drug_ingredients
)
