WITH used AS (
    SELECT dataset_id, run_at, unnest(['tab', 'area', 'cat01', 'time']) AS dimension_id,
           unnest([tab_code, area_code, category_code, time_code]) AS code
    FROM feed_cells
)
SELECT dataset_id, dimension_id, code, count(*) AS cells,
       min(run_at) AS first_run_at, max(run_at) AS last_run_at
FROM used ANTI JOIN catalog_members USING (dataset_id, dimension_id, code)
WHERE code IS NOT NULL
GROUP BY ALL
