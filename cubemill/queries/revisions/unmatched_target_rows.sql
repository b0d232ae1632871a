WITH batch AS (
    SELECT * FROM feed_cells
    QUALIFY run_at = max(run_at) OVER (PARTITION BY dataset_id) AND has_codes
)
SELECT * FROM raw_cells
SEMI JOIN batch AS covering USING (dataset_id, tab_code, time_code)
ANTI JOIN batch USING (dataset_id, tab_code, area_code, category_code, time_code)
