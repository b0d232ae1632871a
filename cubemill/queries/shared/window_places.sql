SELECT dataset_id,
       row_number() OVER (PARTITION BY dataset_id ORDER BY code DESC)::INT AS month_rank,
       code AS time_code
FROM catalog_members
WHERE dimension_id = 'time' AND contains(member_name, '月')
QUALIFY month_rank <= 60
