WITH employment AS (
    SELECT DISTINCT area_code, period, value AS people_in_work
    FROM labour_cells JOIN calendar USING (time_code)
    WHERE tab_code = '1' AND category_code = '000' AND isfinite(value)
)
SELECT dataset_id, area_code, category_code, period, value AS index_value,
       people_in_work, unemployment_pct
FROM index_rows
LEFT JOIN employment USING (area_code, period)
LEFT JOIN unemployment USING (area_code, period)
