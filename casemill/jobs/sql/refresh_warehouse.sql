-- with: kept_drugs, staged_versions
WITH old_drugs AS (SELECT * FROM kept_drugs WHERE scope = 'staged'),
new_drugs AS (
    SELECT DISTINCT
        event_id, active_substance, drug_role, drug_start_date, dosage,
        regexp_replace(
            medicinal_product, '\s(tablets|injection|oral solution|soft-cap|patch)$', ''
        ) AS medicinal_product
    FROM old_drugs
),
unseen AS (
    SELECT medicinal_product, active_substance, bool_and(is_new) AS added
    FROM (
        SELECT medicinal_product, active_substance, false AS is_new FROM old_drugs
        UNION ALL SELECT medicinal_product, active_substance, true FROM new_drugs
    )
    ANTI JOIN drug_ingredients USING (medicinal_product, active_substance)
    GROUP BY ALL
),
dimension AS (
    SELECT *, false AS added FROM drug_ingredients
    UNION ALL
    SELECT
        (SELECT coalesce(max(id), 0) FROM drug_ingredients)
            + row_number() OVER (ORDER BY added, medicinal_product, active_substance),
        *
    FROM unseen
),
untouched AS (
    SELECT drug_id AS id, count(*) AS untouched_rows
    FROM history_drugs ANTI JOIN staged_versions ON event_id = staged_versions.id
    GROUP BY ALL
)
SELECT
    id, medicinal_product, active_substance, added,
    coalesce(untouched_rows, 0) + coalesce(old_rows, 0) AS drug_rows_before,
    coalesce(untouched_rows, 0) + coalesce(new_rows, 0) AS drug_rows_after
FROM dimension
LEFT JOIN untouched USING (id)
LEFT JOIN (
    SELECT medicinal_product, active_substance, count(*) AS old_rows FROM old_drugs GROUP BY ALL
) USING (medicinal_product, active_substance)
LEFT JOIN (
    SELECT medicinal_product, active_substance, count(*) AS new_rows FROM new_drugs GROUP BY ALL
) USING (medicinal_product, active_substance)
