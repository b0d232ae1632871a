SELECT * FROM raw_cells
