WITH walks AS (
    SELECT dataset_id, run_at, max(ending) AS chain_state, max(start_position) AS stop_position,
           count(cell_count)::INT AS chain_pages,
           coalesce(sum(cell_count), 0)::BIGINT AS chain_cells
    FROM chain_steps GROUP BY ALL
)
SELECT walks.*, (coalesce(answered, 0) - chain_pages)::INT AS stray_pages
FROM walks
SEMI JOIN (SELECT * FROM api_responses WHERE endpoint = 'getStatsData') USING (dataset_id, run_at)
LEFT JOIN (SELECT dataset_id, run_at, count(*) AS answered FROM data_pages GROUP BY ALL)
     USING (dataset_id, run_at)
