-- with: json_files
SELECT
    file_name AS source_file,
    status,
    len(results) AS reports,
    len([r FOR r IN results IF (r ->> 'serious') = '1']) AS serious_reports,
    len(json_extract(to_json(results), '$[*].patient.drug[*]')) AS drug_entries,
    len(json_extract(to_json(results), '$[*].patient.reaction[*]')) AS reaction_entries
FROM json_files
