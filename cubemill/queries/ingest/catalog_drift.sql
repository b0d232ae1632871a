WITH listed AS (
    SELECT * FROM run_members WHERE dimension_id IS NOT NULL AND code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dataset_id, run_at, dimension_id, code
                               ORDER BY dimension_no, member_no) = 1
),
runs AS (
    SELECT dataset_id, run_at, lag(run_at) OVER (PARTITION BY dataset_id ORDER BY run_at) AS earlier
    FROM run_metadata QUALIFY earlier IS NOT NULL
),
before AS (
    SELECT listed.* REPLACE (runs.run_at AS run_at)
    FROM runs JOIN listed ON listed.dataset_id = runs.dataset_id AND listed.run_at = earlier
),
after AS (SELECT * FROM listed SEMI JOIN runs USING (dataset_id, run_at))
SELECT dataset_id, run_at, dimension_id, code,
       CASE WHEN before.member_no IS NULL THEN 'added'
            WHEN after.member_no IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       before.member_name AS old_name, after.member_name AS new_name
FROM before FULL JOIN after USING (dataset_id, run_at, dimension_id, code)
WHERE change_kind <> 'changed' OR old_name IS DISTINCT FROM new_name
   OR before.parent_code IS DISTINCT FROM after.parent_code
