WITH bases AS (
    SELECT dataset_id, area_code, category_code, avg(value) AS base_value
    FROM index_cells WHERE year(period) = 2023 GROUP BY ALL HAVING count(*) = 12
)
SELECT dataset_id, area_code, category_code, period, base_value,
       100 * value::DOUBLE / nullif(base_value, 0) AS rebased_value
FROM index_cells LEFT JOIN bases USING (dataset_id, area_code, category_code)
