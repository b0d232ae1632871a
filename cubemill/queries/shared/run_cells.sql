-- Each cell key's last delivery within each run.
SELECT * FROM feed_cells WHERE has_codes
QUALIFY feed_id = max(feed_id) OVER (
    PARTITION BY dataset_id, run_at, tab_code, area_code, category_code, time_code)
