SELECT dataset_id, area_code, category_code, period, value AS index_value
FROM index_cells
QUALIFY period = max(period) OVER (PARTITION BY dataset_id, area_code, category_code)
