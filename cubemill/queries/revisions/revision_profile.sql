WITH compared AS (
    SELECT dataset_id, category_code, arg_max(value, run_at) - arg_min(value, run_at) AS revision
    FROM run_cells
    WHERE tab_code = '1' AND period IS NOT NULL AND value IS NOT NULL
    GROUP BY dataset_id, area_code, category_code, time_code
    HAVING count(*) > 1
)
SELECT dataset_id, category_code, count(*) AS compared_cells,
       count(*) FILTER (revision <> 0) AS revised_cells,
       sum(revision)::DECIMAL(38, 8) AS net_revision, avg(abs(revision)) AS mean_abs_revision,
       max(abs(revision))::DECIMAL(38, 8) AS max_abs_revision
FROM compared
GROUP BY dataset_id, category_code
