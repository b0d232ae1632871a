SELECT * EXCLUDE (footnote, received_at) FROM cell_feed WHERE tab_code = '1'
