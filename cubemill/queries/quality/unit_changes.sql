WITH main_units AS (
    SELECT dataset_id, run_at, tab_code, nullif(unit, '') AS new_unit, count(*) AS cells
    FROM feed_cells
    WHERE tab_code IS NOT NULL
    GROUP BY dataset_id, run_at, tab_code, new_unit
    QUALIFY row_number() OVER (PARTITION BY dataset_id, run_at, tab_code
                               ORDER BY cells DESC, new_unit DESC NULLS LAST) = 1
)
SELECT dataset_id, run_at, tab_code, lag(run_at) OVER by_run AS previous_run_at,
       lag(new_unit) OVER by_run AS old_unit, new_unit, cells
FROM main_units
WINDOW by_run AS (PARTITION BY dataset_id, tab_code ORDER BY run_at)
QUALIFY previous_run_at IS NOT NULL AND old_unit IS DISTINCT FROM new_unit
