SELECT dataset_id, run_at, tab_code, area_code, category_code, time_code, count(*) AS occurrences,
       max(feed_id) AS last_feed_id, count(DISTINCT [value_raw]) > 1 AS conflicting
FROM feed_cells
WHERE has_codes
GROUP BY ALL
HAVING count(*) > 1
