SELECT dataset_id, tab_code, area_code, category_code, time_code, value, value_raw, unit, run_at
FROM feed_cells
WHERE has_codes AND received_at <= TIMESTAMPTZ '2026-06-15 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY dataset_id, tab_code, area_code, category_code, time_code
                           ORDER BY run_at DESC, feed_id DESC) = 1
