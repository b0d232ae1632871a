SELECT dataset_id, staged_cells.period, count(*) AS row_count,
       count(*) - count(calendar.period) AS not_monthly
FROM staged_cells LEFT JOIN calendar USING (time_code)
GROUP BY dataset_id, staged_cells.period
