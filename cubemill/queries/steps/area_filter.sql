SELECT * EXCLUDE (footnote, received_at) FROM cell_feed SEMI JOIN areas_in_scope USING (area_code)
