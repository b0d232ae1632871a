SELECT * FROM refreshed_cells
