-- with: page_reports, landed_feed
-- The rules are stated once for rows of every origin, and each job picks the origins it loads.
SELECT 'bronze' AS origin, source_file, report_pos, report FROM page_reports
UNION ALL
SELECT 'landed', file_date || '_' || page || '.json', report_pos, to_json(f) FROM landed_feed f
UNION ALL
SELECT 'feed', feed_seq::VARCHAR, 0, to_json(f) FROM feed_reports f
