SELECT dataset_id, area_code, period,
       count(*)::INT AS group_count, sum(weight)::BIGINT AS weight_sum,
       sum(weight * value::DOUBLE) / sum(weight) AS composite_index
FROM index_cells
JOIN weights USING (dataset_id, area_code, category_code)
SEMI JOIN major_groups USING (category_code)
GROUP BY ALL
