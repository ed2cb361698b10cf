-- with: raw_drugs, product_names, substance_names, numbers, dates, dose_units
SELECT
    origin, safetyreportid, source_file, report_pos,
    try_cast(safetyreportid AS BIGINT) AS event_id,
    medicinal_product,
    active_substance,
    coalesce(
        ['suspect', 'concomitant', 'interacting'][
            list_position(['1', '2', '3'], drugcharacterization)
        ],
        'unknown'
    ) AS drug_role,
    starts.day AS drug_start_date,
    ends.day AS drug_end_date,
    doses.number AS dosage,
    units.unit AS dosage_unit,
    totals.number AS cumulative_dosage,
    total_units.unit AS cumulative_dosage_unit
FROM raw_drugs d
JOIN product_names p ON p.medicinalproduct IS NOT DISTINCT FROM d.medicinalproduct
JOIN substance_names s ON s.activesubstancename IS NOT DISTINCT FROM d.activesubstancename
LEFT JOIN dates starts ON starts.raw = drugstartdate
LEFT JOIN dates ends ON ends.raw = drugenddate
LEFT JOIN numbers doses ON doses.raw = drugstructuredosagenumb
LEFT JOIN numbers totals ON totals.raw = drugcumulativedosagenumb
LEFT JOIN dose_units units ON units.code = drugstructuredosageunit
LEFT JOIN dose_units total_units ON total_units.code = drugcumulativedosageunit
WHERE regexp_full_match(safetyreportid, ' *\d{1,18} *')
