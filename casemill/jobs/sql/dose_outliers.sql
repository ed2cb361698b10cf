-- with: named_drugs
WITH doses AS (
    SELECT *, dosage::DOUBLE * [1e-3, 1, 1e3, 1e6][list_position(['mcg', 'mg', 'g', 'kg'], dosage_unit)] AS mg
    FROM named_drugs
    WHERE active_substance <> 'unknown' AND isfinite(dosage) AND mg > 0
),
medians AS (
    SELECT active_substance, median(mg) AS median_mg, count(*) AS entries FROM doses GROUP BY ALL
)
SELECT
    event_id, drug_id, active_substance, dosage, dosage_unit, median_mg, entries,
    log10(mg / median_mg) AS orders_off
FROM doses
JOIN medians USING (active_substance)
WHERE greatest(mg / median_mg, median_mg / mg) >= 999.9977
