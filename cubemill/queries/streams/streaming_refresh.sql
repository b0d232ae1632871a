SELECT * EXCLUDE (is_release)
FROM (SELECT *, true AS is_release FROM released_rows UNION ALL SELECT *, false FROM raw_cells)
QUALIFY row_number() OVER (PARTITION BY dataset_id, tab_code, area_code, category_code, time_code
                           ORDER BY loaded_at DESC, is_release DESC) = 1
