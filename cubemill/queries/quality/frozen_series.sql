WITH islands AS (
    SELECT *,
           row_number() OVER (PARTITION BY dataset_id, area_code, category_code ORDER BY period)
           - row_number() OVER (PARTITION BY dataset_id, area_code, category_code, value
                                ORDER BY period) AS island
    FROM index_cells
)
SELECT dataset_id, area_code, category_code, min(period) AS first_period,
       max(period) AS last_period, count(*)::INT AS figures, value AS index_value
FROM islands
GROUP BY dataset_id, area_code, category_code, value, island
HAVING count(*) >= 12
