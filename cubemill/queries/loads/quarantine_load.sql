SELECT feed_id, dataset_id, run_at, tab_code, area_code, category_code, time_code, value_raw,
       CASE WHEN NOT has_codes THEN 'null_code'
            WHEN period IS NULL THEN 'not_monthly'
            WHEN area_name IS NULL THEN 'unknown_area'
            WHEN feed_id < max(feed_id) OVER (
                     PARTITION BY dataset_id, run_at, tab_code, area_code, category_code, time_code)
                 THEN 'superseded' END AS reason
FROM feed_cells LEFT JOIN survey_areas USING (area_code)
QUALIFY reason IS NOT NULL
