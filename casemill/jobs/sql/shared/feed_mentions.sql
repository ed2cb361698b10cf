-- with: newest_deliveries, typed_drugs
SELECT DISTINCT id, serious, active_substance
FROM newest_deliveries
JOIN typed_drugs USING (origin, source_file)
