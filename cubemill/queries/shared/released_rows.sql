-- The rows that each good run brings to the raw table.
SELECT dataset_id, tab_code, area_code, category_code, time_code, value, value_raw, unit,
       run_at AS loaded_at
FROM offered_cells
QUALIFY cell_no = max(cell_no) OVER (
    PARTITION BY dataset_id, run_at, area_code, category_code, time_code)
