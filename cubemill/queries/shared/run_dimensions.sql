WITH lists AS (
    SELECT *, CASE json_type(listed) WHEN 'OBJECT' THEN [listed]
                                     ELSE json_extract(listed, '$[*]') END AS items
    FROM run_metadata
),
dimensions AS (
    SELECT dataset_id, run_at, generate_subscripts(items, 1) AS place, unnest(items) AS item
    FROM lists
)
SELECT dataset_id, run_at, place::INT AS dimension_no, item ->> '/@id' AS dimension_id,
       json_extract(item, '$.CLASS') AS listed
FROM dimensions
