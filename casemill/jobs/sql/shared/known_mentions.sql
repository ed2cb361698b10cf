-- with: mentions
SELECT * FROM mentions WHERE active_substance <> 'unknown'
