SELECT dataset_id, cell.area_code, category_code, cell.period, value AS index_value,
       labour.period AS labour_period, unemployment_pct
FROM index_cells AS cell
ASOF LEFT JOIN unemployment AS labour
     ON labour.area_code = cell.area_code AND labour.period <= cell.period
