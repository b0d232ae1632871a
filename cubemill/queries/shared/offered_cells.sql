-- The cells of good runs that are in scope and in their run's window.
SELECT * FROM chain_cells
SEMI JOIN (SELECT * FROM run_outcomes WHERE outcome = 'loaded') USING (dataset_id, run_at)
SEMI JOIN run_windows USING (dataset_id, run_at, time_code)
SEMI JOIN major_groups USING (category_code)
SEMI JOIN areas_in_scope USING (area_code)
WHERE tab_code = '1'
