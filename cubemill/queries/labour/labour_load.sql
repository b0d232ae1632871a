SELECT DISTINCT tab_code, area_code, category_code, time_code, period,
       TRY_CAST(value::VARCHAR AS DECIMAL(28, 8)) AS labour_value, value_raw, unit
FROM labour_cells LEFT JOIN calendar USING (time_code)
