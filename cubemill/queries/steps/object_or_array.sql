SELECT dataset_id, run_at, dimension_no, dimension_id,
       nullif(json_type(listed), 'NULL') = 'OBJECT' AS is_lone_object,
       CASE json_type(listed) WHEN 'OBJECT' THEN 1
                              WHEN 'ARRAY' THEN json_array_length(listed)::INT END AS members
FROM run_dimensions
