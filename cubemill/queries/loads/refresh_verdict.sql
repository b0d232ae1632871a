WITH runs AS (
    SELECT dataset_id, run_at, nullif(outcome, 'loaded') AS failure
    FROM run_outcomes
    QUALIFY run_at = max(run_at) OVER (PARTITION BY dataset_id)
), batch AS (
    SELECT cell.* REPLACE (TIMESTAMP '2026-09-01 00:05:00' AS loaded_at)
    FROM released_rows AS cell
    SEMI JOIN runs ON runs.dataset_id = cell.dataset_id AND runs.run_at = cell.loaded_at
), final_cells AS (
    SELECT dataset_id, tab_code, loaded_at FROM batch
    UNION ALL
    SELECT dataset_id, tab_code, loaded_at FROM raw_cells
    ANTI JOIN batch USING (dataset_id, tab_code, area_code, category_code, time_code)
), counts AS (
    SELECT dataset_id, count(*) AS stored_rows,
           count(*) FILTER (loaded_at = TIMESTAMP '2026-09-01 00:05:00') AS refreshed_rows,
           max(loaded_at) AS last_loaded_at
    FROM final_cells WHERE tab_code <> 'TEST' GROUP BY ALL
)
SELECT dataset_id, run_at, failure, coalesce(stored_rows, 0) AS stored_rows,
       coalesce(refreshed_rows, 0) AS refreshed_rows, last_loaded_at,
       CASE WHEN count(failure) OVER () > 0 THEN 'extract_failed'
            WHEN (SELECT coalesce(sum(stored_rows), 0) FROM counts) < 20000 THEN 'gate_failed'
            ELSE 'succeeded' END AS job_state
FROM runs LEFT JOIN counts USING (dataset_id)
