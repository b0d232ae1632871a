WITH cells AS (
    SELECT dataset_id, run_at, count(*) AS fetched,
           count(tab_code || area_code || category_code || time_code) AS keyed
    FROM chain_cells GROUP BY ALL
)
SELECT dataset_id, run_at, coalesce(fetched, 0) AS fetched,
       CASE WHEN (dataset_id, run_at) NOT IN (SELECT (dataset_id, run_at) FROM run_metadata)
                 THEN 'no_metadata'
            WHEN (dataset_id, run_at) NOT IN (SELECT (dataset_id, run_at) FROM run_windows)
                 THEN 'no_months'
            WHEN ending <> 'complete' THEN 'incomplete_chain'
            WHEN keyed < cells.fetched THEN 'null_code'
            ELSE 'loaded' END AS outcome
FROM chain_steps LEFT JOIN cells USING (dataset_id, run_at)
WHERE ending IS NOT NULL
