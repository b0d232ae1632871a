SELECT dataset_id, run_at, code, member_name FROM run_time_members
