SELECT * FROM raw_cells WHERE tab_code <> 'TEST'
