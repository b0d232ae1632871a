-- The cells of complete chains, numbered in chain order.
SELECT * EXCLUDE (start_position) REPLACE (
           row_number() OVER (PARTITION BY dataset_id, run_at ORDER BY start_position, cell_no)
           AS cell_no)
FROM page_cells
SEMI JOIN chain_steps USING (dataset_id, run_at, start_position)
SEMI JOIN (SELECT * FROM chain_steps WHERE ending = 'complete') USING (dataset_id, run_at)
