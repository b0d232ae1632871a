SELECT dataset_id, area_code, category_code, period,
       CASE WHEN cell.period IS NULL THEN 'absent' ELSE 'blank' END AS gap_kind
FROM (SELECT DISTINCT dataset_id, area_code FROM index_rows)
JOIN (SELECT DISTINCT dataset_id, category_code FROM index_rows) USING (dataset_id)
JOIN (SELECT DISTINCT dataset_id, period FROM index_rows) USING (dataset_id)
LEFT JOIN index_rows AS cell USING (dataset_id, area_code, category_code, period)
WHERE value IS NULL
