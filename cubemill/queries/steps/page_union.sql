SELECT dataset_id, run_at, count(*) AS cells,
       count(DISTINCT [tab_code, area_code, category_code, time_code]) AS cell_keys
FROM page_cells
GROUP BY ALL
