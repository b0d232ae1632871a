SELECT dataset_id, tab_code, unit, count(*) AS cells FROM page_cells GROUP BY ALL
