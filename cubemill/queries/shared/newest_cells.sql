-- Each cell key's newest delivery.
SELECT * FROM feed_cells WHERE has_codes
QUALIFY row_number() OVER (PARTITION BY dataset_id, tab_code, area_code, category_code, time_code
                           ORDER BY run_at DESC, feed_id DESC) = 1
