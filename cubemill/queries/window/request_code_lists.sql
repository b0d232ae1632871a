WITH wanted AS (
    SELECT DISTINCT dataset_id, dimension_id, code FROM catalog_members
    WHERE dimension_id = 'tab' AND code = '1'
       OR dimension_id = 'cat01' AND code IN (SELECT * FROM major_groups)
       OR dimension_id = 'area' AND code IN (SELECT * FROM areas_in_scope)
    UNION ALL
    SELECT dataset_id, 'time', time_code FROM window_places
)
SELECT dataset_id,
       coalesce(string_agg(code, ',') FILTER (dimension_id = 'tab'), '') AS cd_tab,
       coalesce(string_agg(code, ',' ORDER BY code) FILTER (dimension_id = 'cat01'), '')
           AS cd_cat01,
       coalesce(string_agg(code, ',' ORDER BY code) FILTER (dimension_id = 'area'), '') AS cd_area,
       coalesce(string_agg(code, ',' ORDER BY code DESC) FILTER (dimension_id = 'time'), '')
           AS cd_time
FROM (SELECT DISTINCT dataset_id FROM catalog_members) LEFT JOIN wanted USING (dataset_id)
GROUP BY dataset_id
