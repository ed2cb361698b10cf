-- with: substance_months
SELECT * FROM substance_months
