SELECT dataset_id, area_code, category_code, period, value AS index_value,
       count(*) OVER three::INT AS months_3, avg(value) OVER three AS mean_3,
       count(*) OVER twelve::INT AS months_12, avg(value) OVER twelve AS mean_12,
       min(value) OVER twelve AS min_12, max(value) OVER twelve AS max_12
FROM index_cells
WINDOW series AS (PARTITION BY dataset_id, area_code, category_code ORDER BY period),
       three AS (series RANGE INTERVAL 2 MONTH PRECEDING),
       twelve AS (series RANGE INTERVAL 11 MONTH PRECEDING)
