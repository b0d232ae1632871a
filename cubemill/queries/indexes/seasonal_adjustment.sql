WITH positive AS (SELECT *, month(period) AS season FROM index_cells WHERE value > 0),
trends AS (
    SELECT dataset_id, area_code, category_code, cell.period, cell.season, cell.value,
           CASE WHEN count(*) = 13 THEN weighted_avg(near.value::DOUBLE,
               CASE abs(date_diff('month', cell.period, near.period)) WHEN 6 THEN 1 ELSE 2 END)
           END AS trend
    FROM positive AS cell JOIN positive AS near USING (dataset_id, area_code, category_code)
    WHERE abs(date_diff('month', cell.period, near.period)) <= 6
    GROUP BY ALL
),
factors AS (
    SELECT dataset_id, area_code, category_code, season,
           avg(value / trend) / avg(avg(value / trend)) OVER series AS seasonal_factor
    FROM trends
    WHERE trend IS NOT NULL
    GROUP BY dataset_id, area_code, category_code, season
    WINDOW series AS (PARTITION BY dataset_id, area_code, category_code)
    QUALIFY count(*) OVER series = 12
)
SELECT dataset_id, area_code, category_code, period, trend, seasonal_factor,
       value / seasonal_factor AS adjusted_value
FROM trends JOIN factors USING (dataset_id, area_code, category_code, season)
