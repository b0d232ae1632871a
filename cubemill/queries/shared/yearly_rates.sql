SELECT dataset_id, area_code, category_code, cell.period,
       100 * (cell.value - base.value)::DOUBLE / base.value::DOUBLE AS rate
FROM index_cells AS cell JOIN index_cells AS base USING (dataset_id, area_code, category_code)
WHERE base.period = cell.period - INTERVAL 12 MONTH AND base.value <> 0
