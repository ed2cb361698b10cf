-- with: null_cells
SELECT * FROM null_cells
