WITH taken AS (
    SELECT *, max(loaded_at) OVER (PARTITION BY dataset_id, tab_code) AS last_loaded_at,
           max(loaded_at) OVER () AS latest
    FROM raw_cells LEFT JOIN calendar USING (time_code)
    WHERE tab_code <> 'TEST'
)
SELECT dataset_id, tab_code, count(*) AS row_count, last_loaded_at,
       count(*) FILTER (loaded_at = last_loaded_at) AS refreshed_rows,
       max(period) FILTER (value IS NOT NULL) AS newest_period,
       date_trunc('month', make_timestamp(epoch_us(last_loaded_at)))
           < date_trunc('month', make_timestamp(epoch_us(latest))) AS is_overdue
FROM taken
GROUP BY dataset_id, tab_code, last_loaded_at, latest
