WITH parts AS (
    SELECT dataset_id, area_code, category_code, cell.period,
           100 * weight * (cell.value - base.value)::DOUBLE
               / nullif(sum(weight * base.value::DOUBLE)
                            OVER (PARTITION BY dataset_id, area_code, cell.period), 0)
               AS contribution_pts
    FROM index_cells AS cell
    JOIN index_cells AS base USING (dataset_id, area_code, category_code)
    JOIN weights USING (dataset_id, area_code, category_code)
    SEMI JOIN major_groups USING (category_code)
    WHERE base.period = cell.period - INTERVAL 12 MONTH
)
SELECT *,
       sum(contribution_pts) OVER (PARTITION BY dataset_id, area_code, period) AS headline_yoy_pct
FROM parts
