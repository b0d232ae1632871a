SELECT * FROM page_cells
