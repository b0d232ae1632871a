WITH contents AS (
    SELECT dataset_id, run_at, start_position, body_status,
           json_extract(document, '$.GET_STATS_DATA.STATISTICAL_DATA.DATA_INF.VALUE') AS listed,
           json_extract(document, '$.GET_STATS_DATA.STATISTICAL_DATA.RESULT_INF') AS paging
    FROM reached_attempts
    WHERE outcome = 'ok' AND endpoint = 'getStatsData'
)
SELECT dataset_id, run_at, start_position, body_status,
       TRY_CAST(paging ->> 'NEXT_KEY' AS BIGINT) AS next_key,
       TRY_CAST(paging ->> 'TOTAL_NUMBER' AS BIGINT) AS total_cells,
       CASE json_type(listed) WHEN 'OBJECT' THEN [listed]
                              WHEN 'ARRAY' THEN json_extract(listed, '$[*]') END AS cells,
       CASE WHEN cells IS NULL AND body_status <> 1 THEN 'no_values'
            WHEN coalesce(next_key, 0) = 0 THEN 'complete'
            WHEN next_key <= start_position THEN 'bad_cursor' END AS ending
FROM contents
