-- with: kept_reports
SELECT
    id, source_file, transmission_date, serious, drug_rows, reaction_rows,
    EXISTS (SELECT 1 FROM history_events e WHERE e.id = r.id) AS revised
FROM kept_reports r
WHERE scope = 'after cursor'
