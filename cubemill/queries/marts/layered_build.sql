WITH months AS (
    SELECT dataset_id, area_code, period, avg(value) AS monthly_mean
    FROM index_cells SEMI JOIN major_groups USING (category_code)
    GROUP BY ALL
)
SELECT dataset_id, area_code, year(period)::INT AS calendar_year, area_name,
       count(*)::INT AS price_months, avg(monthly_mean) AS mean_index,
       count(unemployment_pct)::INT AS labour_months, avg(unemployment_pct) AS mean_unemployment
FROM months
LEFT JOIN unemployment USING (area_code, period)
LEFT JOIN survey_areas USING (area_code)
GROUP BY ALL
