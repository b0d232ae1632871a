WITH counted AS (
    SELECT 'raw_cells' AS table_name,
           unnest(['tab_code', 'area_code', 'category_code', 'time_code', 'loaded_at']) AS tested,
           count(*) AS checked_rows,
           unnest([count(tab_code), count(area_code), count(category_code), count(time_code),
                   count(loaded_at)]) AS filled
    FROM raw_cells
    UNION ALL
    SELECT 'cell_feed', unnest(['tab_code', 'area_code', 'category_code', 'time_code', 'run_at']),
           count(*),
           unnest([count(tab_code), count(area_code), count(category_code), count(time_code),
                   count(run_at)])
    FROM cell_feed
)
SELECT table_name, tested AS column_name, checked_rows, checked_rows - filled AS null_rows,
       checked_rows = filled AS passed
FROM counted
