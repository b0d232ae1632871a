SELECT dataset_id, run_at, code AS time_code
FROM run_time_members
WHERE contains(member_name, '月') AND code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY dataset_id, run_at ORDER BY code DESC) <= 60
