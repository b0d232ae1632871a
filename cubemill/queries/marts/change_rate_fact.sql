SELECT dataset_id, area_code, category_code, period, cell.value AS index_value,
       100 * (cell.value - monthly.value)::DOUBLE / nullif(monthly.value, 0)::DOUBLE AS mom_pct,
       100 * (cell.value - yearly.value)::DOUBLE / nullif(yearly.value, 0)::DOUBLE AS yoy_pct
FROM index_rows AS cell
LEFT JOIN (SELECT * REPLACE ((period + INTERVAL 1 MONTH)::DATE AS period) FROM index_rows)
     AS monthly USING (dataset_id, area_code, category_code, period)
LEFT JOIN (SELECT * REPLACE ((period + INTERVAL 12 MONTH)::DATE AS period) FROM index_rows)
     AS yearly USING (dataset_id, area_code, category_code, period)
