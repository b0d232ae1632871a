-- The raw table after each dataset's newest run is loaded.
WITH batch AS (
    SELECT * FROM released_rows
    SEMI JOIN (SELECT dataset_id, max(run_at) AS loaded_at FROM api_responses GROUP BY ALL)
    USING (dataset_id, loaded_at)
)
SELECT * FROM batch
UNION ALL
SELECT * FROM raw_cells
ANTI JOIN batch USING (dataset_id, tab_code, area_code, category_code, time_code)
