SELECT dataset_id, time_bucket(INTERVAL 1 HOUR, received_at) AS window_start, count(*) AS cells,
       count(*) - count(value) AS missing_cells,
       count(*) FILTER (received_at > run_at + INTERVAL 24 HOUR) AS late_cells
FROM feed_cells
GROUP BY dataset_id, window_start
