WITH months AS (
    SELECT dataset_id, time_code,
           row_number() OVER (PARTITION BY dataset_id ORDER BY time_code DESC) AS age
    FROM (SELECT DISTINCT dataset_id, time_code FROM raw_cells WHERE tab_code <> 'TEST')
    SEMI JOIN calendar USING (time_code)
)
SELECT raw_cells.*, CASE WHEN tab_code <> 'TEST' AND age > 60 THEN 'archive' ELSE 'live' END AS tier
FROM raw_cells LEFT JOIN months USING (dataset_id, time_code)
