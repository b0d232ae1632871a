SELECT * FROM staged_cells
