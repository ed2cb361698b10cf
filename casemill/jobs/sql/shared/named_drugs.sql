SELECT d.*, i.medicinal_product, i.active_substance
FROM history_drugs d
JOIN drug_ingredients i ON i.id = d.drug_id
