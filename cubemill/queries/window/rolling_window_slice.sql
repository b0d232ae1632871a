SELECT dataset_id, tab_code, area_code, category_code, time_code, period,
       value AS index_value, value_raw, unit, run_at
FROM newest_cells
SEMI JOIN window_places USING (dataset_id, time_code)
SEMI JOIN major_groups USING (category_code)
SEMI JOIN areas_in_scope USING (area_code)
WHERE tab_code = '1'
