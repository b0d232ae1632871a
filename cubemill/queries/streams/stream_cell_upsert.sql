WITH candidates AS (
    SELECT *, false AS is_sent FROM raw_cells
    UNION ALL
    SELECT dataset_id, tab_code, area_code, category_code, time_code, value, value_raw, unit,
           run_at, true
    FROM newest_cells
)
SELECT * EXCLUDE (is_sent)
FROM candidates
QUALIFY row_number() OVER (PARTITION BY dataset_id, tab_code, area_code, category_code, time_code
                           ORDER BY loaded_at DESC, is_sent DESC) = 1
