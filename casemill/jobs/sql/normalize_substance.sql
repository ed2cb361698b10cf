-- with: substance_names
SELECT d.activesubstancename AS raw_name, active_substance, count(*) AS entries
FROM staged_drugs d
JOIN substance_names n ON n.activesubstancename IS NOT DISTINCT FROM d.activesubstancename
GROUP BY ALL
