WITH batch AS (
    SELECT dataset_id, tab_code, area_code, category_code, time_code, value, value_raw, unit,
           run_at AS loaded_at
    FROM feed_cells
    ANTI JOIN (SELECT * FROM feed_cells WHERE NOT has_codes) USING (dataset_id, run_at)
    QUALIFY row_number() OVER (
        PARTITION BY dataset_id, tab_code, area_code, category_code, time_code
        ORDER BY run_at DESC, feed_id DESC) = 1
)
SELECT * FROM batch
UNION ALL
SELECT * FROM raw_cells
ANTI JOIN batch USING (dataset_id, tab_code, area_code, category_code, time_code)
