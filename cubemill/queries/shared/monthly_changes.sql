SELECT dataset_id, area_code, category_code, cell.period, cell.value - base.value AS change
FROM index_cells AS cell JOIN index_cells AS base USING (dataset_id, area_code, category_code)
WHERE base.period = cell.period - INTERVAL 1 MONTH
