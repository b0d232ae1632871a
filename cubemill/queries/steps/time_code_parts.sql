SELECT dataset_id,
       CASE WHEN time_code[1:4] SIMILAR TO '[0-9]{4}' THEN time_code[1:4]::INT END AS year_part,
       CASE WHEN time_code[7:8] SIMILAR TO '[0-9]{2}' THEN time_code[7:8]::INT END AS month_part,
       count(*) AS row_count
FROM raw_cells
GROUP BY ALL
