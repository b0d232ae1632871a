-- Each category with every ancestor, itself included.
WITH RECURSIVE
tree AS (
    SELECT DISTINCT dataset_id, code, parent_code FROM catalog_members WHERE dimension_id = 'cat01'
),
climb AS (
    SELECT dataset_id, code AS category_code, code AS ancestor_code, parent_code, [code] AS seen
    FROM tree
    UNION ALL
    SELECT climb.dataset_id, category_code, tree.code, tree.parent_code,
           list_append(seen, tree.code)
    FROM climb JOIN tree ON tree.dataset_id = climb.dataset_id AND tree.code = climb.parent_code
    WHERE NOT list_contains(seen, tree.code)
)
SELECT climb.dataset_id, category_code, ancestor_code, (len(seen) - 1)::INT AS distance,
       tree.code IS NULL AS is_root
FROM climb LEFT JOIN tree ON tree.dataset_id = climb.dataset_id AND tree.code = climb.parent_code
