SELECT dataset_id, tab_code, area_code, category_code, time_code, value, value_raw, unit,
       TIMESTAMPTZ '2026-09-01 00:00:00+00' AS loaded_at
FROM newest_cells
