SELECT dataset_id, run_at,
       json_extract(document, '$.GET_META_INFO.METADATA_INF.CLASS_INF.CLASS_OBJ') AS listed
FROM reached_attempts
WHERE outcome = 'ok' AND endpoint = 'getMetaInfo' AND start_position = 1
