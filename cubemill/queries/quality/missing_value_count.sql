WITH taken AS (
    SELECT *, count(*) OVER (PARTITION BY dataset_id) AS total
    FROM raw_cells WHERE tab_code <> 'TEST'
)
SELECT dataset_id, value_raw AS marker, count(*) AS missing_cells,
       count(*) / max(total) AS missing_share
FROM taken
WHERE value IS NULL
GROUP BY ALL
