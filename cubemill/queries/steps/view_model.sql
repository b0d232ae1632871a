SELECT dataset_id, tab_code, area_code, category_code, cell.time_code, calendar.period,
       value AS index_value, value_raw, unit, run_at AS loaded_at
FROM newest_cells AS cell
LEFT JOIN calendar
       ON calendar.time_code = cell.time_code[1:4] || '00' || repeat(cell.time_code[7:8], 2)
UNION ALL
SELECT * FROM staged_cells
ANTI JOIN newest_cells USING (dataset_id, tab_code, area_code, category_code, time_code)
