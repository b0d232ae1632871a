-- Each response once, with its class and the reason.
WITH parsed AS (
    SELECT DISTINCT *, CASE WHEN http_status = 200 AND json_valid(body) THEN body END AS document
    FROM api_responses
),
results AS (
    SELECT *, json_extract(json_extract(document, '$.*')[1], '$.RESULT') AS result FROM parsed
),
statuses AS (
    SELECT *, CASE WHEN json_type(result, '$.STATUS') IN ('BIGINT', 'UBIGINT')
                   THEN TRY_CAST(json_extract_string(result, '$.STATUS') AS INT) END AS body_status
    FROM results
)
SELECT *,
       CASE WHEN http_status IS NULL OR http_status = 429 OR http_status BETWEEN 500 AND 599
                 OR body_status IN (200, 201, 202, 203, 299) THEN 'retryable'
            WHEN body_status IN (0, 1, 2) THEN 'ok'
            ELSE 'fatal' END AS outcome,
       CASE WHEN http_status IS NULL THEN 'network'
            WHEN http_status <> 200 THEN 'http'
            WHEN document IS NULL THEN 'not_json'
            ELSE 'status' END AS reason
FROM statuses
