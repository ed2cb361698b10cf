-- with: product_names
SELECT d.medicinalproduct AS raw_name, medicinal_product, count(*) AS entries
FROM staged_drugs d
JOIN product_names n ON n.medicinalproduct IS NOT DISTINCT FROM d.medicinalproduct
GROUP BY ALL
