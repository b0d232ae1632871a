WITH lists AS (
    SELECT *, CASE json_type(listed) WHEN 'OBJECT' THEN [listed]
                                     ELSE json_extract(listed, '$[*]') END AS items
    FROM run_dimensions
),
members AS (
    SELECT * EXCLUDE (listed, items), generate_subscripts(items, 1) AS place, unnest(items) AS item
    FROM lists
)
SELECT dataset_id, run_at, dimension_no, place::INT AS member_no, dimension_id,
       item ->> '/@code' AS code, item ->> '/@name' AS member_name,
       item ->> '/@parentCode' AS parent_code
FROM members
