-- with: product_names, substance_names
SELECT active_substance, medicinal_product, count(*) AS entries
FROM staged_drugs d
JOIN product_names p ON p.medicinalproduct IS NOT DISTINCT FROM d.medicinalproduct
JOIN substance_names s ON s.activesubstancename IS NOT DISTINCT FROM d.activesubstancename
GROUP BY ALL
