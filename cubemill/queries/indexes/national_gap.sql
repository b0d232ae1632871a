SELECT dataset_id, city.area_code, category_code, period, city.value AS index_value,
       whole.value AS national_value, (city.value - whole.value)::DECIMAL(38, 8) AS gap_points,
       100 * gap_points::DOUBLE / nullif(whole.value, 0)::DOUBLE AS gap_pct
FROM index_cells AS city
LEFT JOIN (SELECT * FROM index_cells WHERE area_code = '00000') AS whole
     USING (dataset_id, category_code, period)
WHERE city.area_code <> '00000'
