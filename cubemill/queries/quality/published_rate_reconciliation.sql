WITH published AS (
    SELECT *, (period - to_months(CASE tab_code WHEN '2' THEN 1 ELSE 12 END))::DATE AS base_period
    FROM raw_cells JOIN calendar USING (time_code)
    WHERE tab_code IN ('2', '3') AND value IS NOT NULL
)
SELECT dataset_id, tab_code, area_code, category_code, time_code, published.value AS published_pct,
       100 * (cell.value - base.value)::DOUBLE / nullif(base.value, 0)::DOUBLE AS computed_pct,
       CASE WHEN computed_pct IS NULL THEN 'unchecked'
            WHEN round(abs(computed_pct - published.value), 9) <= 0.15 THEN 'match'
            ELSE 'mismatch' END AS verdict
FROM published
LEFT JOIN index_cells AS cell USING (dataset_id, area_code, category_code, period)
LEFT JOIN (SELECT * RENAME (period AS base_period) FROM index_cells) AS base
     USING (dataset_id, area_code, category_code, base_period)
