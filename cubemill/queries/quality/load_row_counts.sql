WITH rows_per_run AS (
    SELECT dataset_id, run_at, count(*) AS delivered_rows, count(DISTINCT feed_id) AS fetched_cells
    FROM cell_feed GROUP BY ALL
),
runs AS (
    SELECT rows_per_run.*, count(feed_id) AS keyed_rows,
           count(feed_id) - count(value) AS missing_values
    FROM rows_per_run LEFT JOIN run_cells USING (dataset_id, run_at) GROUP BY ALL
)
SELECT *, max(keyed_rows) OVER earlier AS expected_rows,
       coalesce(keyed_rows * 28800 < max(keyed_rows) OVER earlier * 20000, false) AS is_thin
FROM runs
WINDOW earlier AS (PARTITION BY dataset_id ORDER BY run_at
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
