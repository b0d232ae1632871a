SELECT dataset_id, area_code, category_code, period, unemployment_pct
FROM index_rows LEFT JOIN unemployment USING (area_code, period)
