SELECT feed_id, dataset_id, tab_code, area_code, category_code, time_code, value, value_raw, unit
FROM delivered
