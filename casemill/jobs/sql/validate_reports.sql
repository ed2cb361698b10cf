-- with: typed_reports
SELECT DISTINCT
    source_file, report_pos, failure[1] AS field_name, failure[2] AS raw_value, safetyreportid
FROM (SELECT *, unnest(failures) AS failure FROM typed_reports WHERE origin = 'staged')
