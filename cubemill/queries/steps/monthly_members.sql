SELECT dataset_id, code, member_name
FROM catalog_members
WHERE dimension_id = 'time' AND contains(member_name, '月')
