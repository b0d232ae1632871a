SELECT * FROM raw_cells WHERE value IS NULL OR value <= 500
