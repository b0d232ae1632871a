-- The monthly rows of the index, with or without a value.
SELECT dataset_id, area_code, category_code, period, value
FROM raw_cells JOIN calendar USING (time_code)
WHERE tab_code = '1'
