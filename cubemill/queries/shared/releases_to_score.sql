-- The releases of index cells whose next release is after the training period.
SELECT dataset_id, area_code, category_code, period, make_timestamp(epoch_us(run_at)) AS run_at,
       value IS DISTINCT FROM lead(value) OVER by_run AS changed
FROM run_cells WHERE tab_code = '1' AND period IS NOT NULL
WINDOW by_run AS (PARTITION BY dataset_id, area_code, category_code, period ORDER BY run_at)
QUALIFY lead(run_cells.run_at) OVER by_run >= TIMESTAMPTZ '2026-08-01 00:00:00+00'
