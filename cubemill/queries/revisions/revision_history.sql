WITH marked AS (
    SELECT *, [value_raw] IS DISTINCT FROM lag([value_raw]) OVER (
                  PARTITION BY dataset_id, tab_code, area_code, category_code, time_code
                  ORDER BY run_at) AS starts
    FROM run_cells
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER by_run::INT AS version_no,
           lead(run_at) OVER by_run AS next_run_at
    FROM marked
    WINDOW by_run AS (PARTITION BY dataset_id, tab_code, area_code, category_code, time_code
                      ORDER BY run_at)
)
SELECT dataset_id, tab_code, area_code, category_code, time_code, version_no,
       min(run_at) AS valid_from, arg_max_null(next_run_at, run_at) AS valid_to,
       value, value_raw, count(*)::INT AS deliveries
FROM numbered
GROUP BY ALL
