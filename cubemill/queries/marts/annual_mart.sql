SELECT dataset_id, area_code, category_code, year(period)::INT AS calendar_year,
       count(value)::INT AS months_observed, avg(value) AS mean_index,
       min(value) AS min_index, max(value) AS max_index
FROM index_rows
GROUP BY ALL
