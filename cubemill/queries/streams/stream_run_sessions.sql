WITH marked AS (
    SELECT *, received_at > INTERVAL 5 MINUTE + lag(received_at) OVER (
                  PARTITION BY dataset_id, run_at ORDER BY received_at) AS follows_gap
    FROM feed_cells
),
numbered AS (
    SELECT *, count(*) FILTER (follows_gap) OVER (
                  PARTITION BY dataset_id, run_at ORDER BY received_at) AS burst
    FROM marked
)
SELECT dataset_id, run_at, min(received_at) AS first_received_at,
       max(received_at) AS last_received_at, count(*) AS cells
FROM numbered
GROUP BY dataset_id, run_at, burst
