SELECT *
FROM (VALUES ('001', 'kg'), ('002', 'g'), ('003', 'mg'), ('004', 'mcg')) AS units (code, unit)
