WITH written AS (
    SELECT dataset_id, loaded_at AS run_at, count(*) AS cells, count(*) - count(value) AS missing
    FROM released_rows GROUP BY ALL
)
SELECT dataset_id, run_at, outcome,
       CASE WHEN outcome = 'loaded' THEN fetched END AS fetched_cells,
       CASE WHEN outcome = 'loaded' THEN coalesce(cells, 0) END AS written_rows,
       CASE WHEN outcome = 'loaded' THEN coalesce(missing, 0) END AS missing_values
FROM run_outcomes LEFT JOIN written USING (dataset_id, run_at)
