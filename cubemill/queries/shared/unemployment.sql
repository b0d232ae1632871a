SELECT DISTINCT area_code, period, value AS unemployment_pct
FROM labour_cells JOIN calendar USING (time_code)
WHERE tab_code = '2' AND category_code = '000' AND isfinite(value)
