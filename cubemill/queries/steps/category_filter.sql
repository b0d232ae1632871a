SELECT * EXCLUDE (footnote, received_at) FROM cell_feed SEMI JOIN major_groups USING (category_code)
