-- with: reports, named_drugs
SELECT
    grain,
    CASE WHEN grain <> 'all' THEN d.active_substance END AS active_substance,
    CASE WHEN grain = 'role' THEN d.drug_role END AS drug_role,
    count(DISTINCT event_id) AS reports,
    count(DISTINCT event_id) FILTER (serious) AS serious_reports,
    count(DISTINCT medicinal_product) AS products
FROM (SELECT *, unnest(['role', 'substance', 'all']) AS grain FROM named_drugs) d
JOIN reports USING (event_id)
GROUP BY 1, 2, 3
