-- with: duplicate_cases
SELECT * FROM duplicate_cases
