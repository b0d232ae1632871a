-- The positions that each run's walk visits; the last one has an ending.
WITH RECURSIVE
links AS MATERIALIZED (
    SELECT dataset_id, run_at, start_position, next_key, ending,
           coalesce(len(cells), 0) AS cell_count
    FROM data_pages
),
walk AS (
    SELECT DISTINCT dataset_id, run_at, 1::BIGINT AS start_position FROM api_responses
    UNION ALL
    SELECT dataset_id, run_at, next_key
    FROM walk JOIN links USING (dataset_id, run_at, start_position)
    WHERE ending IS NULL
)
SELECT dataset_id, run_at, start_position, cell_count,
       CASE WHEN cell_count IS NULL THEN 'missing_page' ELSE ending END AS ending
FROM walk LEFT JOIN links USING (dataset_id, run_at, start_position)
