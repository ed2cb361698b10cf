-- with: extended_dimension
SELECT * FROM extended_dimension
