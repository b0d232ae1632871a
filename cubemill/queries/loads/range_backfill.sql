WITH batch AS (
    SELECT dataset_id, tab_code, area_code, category_code, time_code, value, value_raw, unit,
           run_at AS loaded_at
    FROM newest_cells
    SEMI JOIN major_groups USING (category_code)
    SEMI JOIN areas_in_scope USING (area_code)
    WHERE tab_code = '1' AND period BETWEEN DATE '2019-01-01' AND DATE '2020-12-01'
)
SELECT * FROM batch
UNION ALL
SELECT * FROM raw_cells
ANTI JOIN batch USING (dataset_id, tab_code, area_code, category_code, time_code)
