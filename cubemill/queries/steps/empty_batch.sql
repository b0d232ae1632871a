SELECT dataset_id, run_at, count(*) AS pages
FROM data_pages ANTI JOIN page_cells USING (dataset_id, run_at)
GROUP BY ALL
