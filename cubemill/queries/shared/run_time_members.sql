-- The members of each run's first time dimension.
SELECT * FROM run_members
SEMI JOIN (
    SELECT dataset_id, run_at, min(dimension_no) AS dimension_no
    FROM run_dimensions WHERE dimension_id = 'time' GROUP BY ALL
) USING (dataset_id, run_at, dimension_no)
