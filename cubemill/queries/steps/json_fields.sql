SELECT dataset_id, run_at, start_position, coalesce(next_key, 0) AS next_key, total_cells,
       coalesce(len(cells), 0)::INT AS cell_count
FROM data_pages
