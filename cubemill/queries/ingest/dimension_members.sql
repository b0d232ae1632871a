SELECT * FROM run_members
