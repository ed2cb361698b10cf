SELECT
    file_name,
    CASE WHEN json_valid(body) THEN body END::JSON AS page_json,
    CASE
        WHEN json_type(page_json) IS DISTINCT FROM 'OBJECT'
            OR NOT list_has_all(
                ['ARRAY', 'NULL'],
                [json_type(page_json, '$.results')]
                    || json_type(page_json, '$.results[*].patient.drug')
                    || json_type(page_json, '$.results[*].patient.reaction')
            )
            OR NOT list_has_all(
                ['OBJECT', 'NULL'],
                json_type(page_json, '$.results[*]')
                    || json_type(page_json, '$.results[*].patient')
                    || json_type(page_json, '$.results[*].patient.drug[*]')
                    || json_type(page_json, '$.results[*].patient.drug[*].activesubstance')
                    || json_type(page_json, '$.results[*].patient.reaction[*]')
            )
            THEN 'malformed'
        WHEN json_array_length(page_json, '$.results') > 0 THEN 'ok'
        ELSE 'empty'
    END AS status,
    CASE WHEN status = 'ok' THEN json_extract(page_json, '$.results[*]') ELSE [] END AS results
FROM bronze_files
WHERE file_name LIKE '%.json'
