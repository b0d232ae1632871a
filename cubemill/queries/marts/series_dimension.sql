WITH spaced AS (
    SELECT *, date_diff('month', lag(period) OVER (
               PARTITION BY dataset_id, area_code, category_code ORDER BY period), period) AS step
    FROM index_cells
),
coverage AS (
    SELECT dataset_id, area_code, category_code, count(*) AS months, min(period) AS first_period,
           max(period) AS last_period, arg_max(value, period) AS latest_value,
           coalesce(max(step) - 1, 0)::INT AS longest_gap
    FROM spaced GROUP BY ALL
),
labels AS (
    SELECT DISTINCT dataset_id, code AS category_code, member_name AS category_name
    FROM catalog_members WHERE dimension_id = 'cat01'
)
SELECT dataset_id, area_code, category_code, category_name, area_name, region_code,
       coalesce(months, 0)::INT AS months_observed, first_period, last_period, latest_value,
       longest_gap
FROM (SELECT DISTINCT dataset_id, area_code, category_code FROM index_rows)
LEFT JOIN coverage USING (dataset_id, area_code, category_code)
LEFT JOIN labels USING (dataset_id, category_code)
LEFT JOIN survey_areas USING (area_code)
