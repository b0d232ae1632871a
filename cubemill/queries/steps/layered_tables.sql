SELECT coalesce(year(period), 0)::INT AS year_id, count(*) AS row_count
FROM staged_cells
GROUP BY ALL
