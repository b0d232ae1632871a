WITH months AS (
    SELECT dataset_id, area_code, category_code,
           unnest(generate_series(min(period), max(period), INTERVAL 1 MONTH))::DATE AS period
    FROM index_cells GROUP BY dataset_id, area_code, category_code
),
cells AS (
    SELECT *,
           CASE WHEN value IS NOT NULL THEN {'period': period, 'value': value::DOUBLE} END AS point
    FROM months LEFT JOIN index_cells USING (dataset_id, area_code, category_code, period)
),
bracketed AS (
    SELECT *, lag(point IGNORE NULLS) OVER series AS low,
           lead(point IGNORE NULLS) OVER series AS high
    FROM cells
    WINDOW series AS (PARTITION BY dataset_id, area_code, category_code ORDER BY period)
)
SELECT dataset_id, area_code, category_code, period,
       coalesce(value::DOUBLE, low.value + (high.value - low.value)
           * date_diff('month', low.period, period) / date_diff('month', low.period, high.period))
           AS filled_value,
       value IS NULL AS is_filled
FROM bracketed
