SELECT * FROM offered_cells
