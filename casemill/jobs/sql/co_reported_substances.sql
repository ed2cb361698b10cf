-- with: serious_pairs
SELECT * FROM serious_pairs
