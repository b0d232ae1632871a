SELECT 'min_rows' AS check_name, count(*) AS observed, 20000::BIGINT AS threshold,
       count(*) >= 20000 AS passed
FROM raw_cells
WHERE tab_code <> 'TEST'
