-- with: landed_feed
SELECT
    file_date, page, report_pos, safetyreportid,
    coalesce(len(patient.drug), 0)::INT AS drug_entries,
    coalesce(len(patient.reaction), 0)::INT AS reaction_entries
FROM landed_feed
