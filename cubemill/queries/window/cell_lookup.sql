SELECT dataset_id, area_code, value, value_raw, loaded_at
FROM raw_cells
WHERE tab_code = '1' AND category_code = '0002' AND time_code = '2025001212'
