-- with: typed_drugs, kept_versions
SELECT scope, d.* EXCLUDE (origin, safetyreportid, source_file, report_pos)
FROM typed_drugs d
JOIN kept_versions USING (origin, safetyreportid, source_file, report_pos)
QUALIFY row_number() OVER (
    PARTITION BY
        scope, event_id, medicinal_product, active_substance, drug_role, drug_start_date, dosage
    ORDER BY drug_end_date, dosage_unit, cumulative_dosage, cumulative_dosage_unit
) = 1
