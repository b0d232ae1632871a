WITH parents AS (
    SELECT dataset_id, parent_code AS category_code
    FROM catalog_members WHERE dimension_id = 'cat01'
),
rolled AS (
    SELECT dataset_id, area_code, ancestor_code AS category_code, period,
           count(*)::INT AS leaf_count, sum(weight)::BIGINT AS weight_sum,
           sum(weight * value::DOUBLE) / sum(weight) AS rolled_index
    FROM index_cells
    JOIN weights USING (dataset_id, area_code, category_code)
    JOIN ancestry USING (dataset_id, category_code)
    ANTI JOIN parents USING (dataset_id, category_code)
    WHERE distance > 0
    GROUP BY dataset_id, area_code, ancestor_code, period
)
SELECT rolled.*, value AS published_value
FROM rolled LEFT JOIN index_cells USING (dataset_id, area_code, category_code, period)
