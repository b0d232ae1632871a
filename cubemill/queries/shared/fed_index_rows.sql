-- The monthly rows of the index after the whole feed is upserted.
WITH cells AS (
    SELECT dataset_id, tab_code, area_code, category_code, time_code, value FROM newest_cells
    UNION ALL
    SELECT dataset_id, tab_code, area_code, category_code, time_code, value FROM raw_cells
    ANTI JOIN newest_cells USING (dataset_id, tab_code, area_code, category_code, time_code)
)
SELECT dataset_id, area_code, category_code, period, value
FROM cells JOIN calendar USING (time_code)
WHERE tab_code = '1'
