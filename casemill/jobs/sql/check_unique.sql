-- with: repeated_ids
SELECT * FROM repeated_ids
