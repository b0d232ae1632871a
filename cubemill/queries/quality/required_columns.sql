SELECT dataset_id, run_at, count(*) AS cells,
       count(*) - count(tab_code) AS null_tab, count(*) - count(area_code) AS null_area,
       count(*) - count(category_code) AS null_category, count(*) - count(time_code) AS null_time,
       count(*) FILTER (NOT has_codes) AS bad_cells, bool_and(has_codes) AS accepted
FROM feed_cells
GROUP BY dataset_id, run_at
