SELECT dataset_id, tab_code, area_code, category_code, cell.time_code, period,
       value AS index_value, value_raw, unit, loaded_at
FROM refreshed_cells AS cell
LEFT JOIN calendar
       ON calendar.time_code = cell.time_code[1:4] || '00' || repeat(cell.time_code[7:8], 2)
QUALIFY count(*) FILTER (tab_code <> 'TEST') OVER () >= 20000
