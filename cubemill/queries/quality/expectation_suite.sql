WITH judged AS (
    SELECT dataset_id, tab_code = '1' AS accepted_measure,
           area_code IN (SELECT * FROM areas_in_scope) AS accepted_area,
           category_code IN (SELECT * FROM major_groups) AS accepted_category,
           period IS NOT NULL AS time_format,
           CASE WHEN tab_code = '1' THEN value > 0 AND value <= 500 END AS value_range
    FROM raw_cells LEFT JOIN calendar USING (time_code)
    WHERE tab_code <> 'TEST'
)
SELECT dataset_id, check_name, count(holds) AS checked_rows,
       count(*) FILTER (NOT holds) AS failed_rows, count(*) FILTER (NOT holds) = 0 AS passed
FROM judged UNPIVOT INCLUDE NULLS (holds FOR check_name IN (
    accepted_measure, accepted_area, accepted_category, time_format, value_range))
GROUP BY dataset_id, check_name
