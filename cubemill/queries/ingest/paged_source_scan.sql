SELECT * EXCLUDE (value) FROM chain_cells
