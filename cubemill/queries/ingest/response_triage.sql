SELECT dataset_id, run_at, endpoint, start_position, attempt, outcome, reason, body_status,
       CASE WHEN outcome <> 'fatal' THEN NULL
            WHEN reason = 'status' THEN result ->> 'ERROR_MSG'
            ELSE substr(body, 1, 200) END AS detail
FROM classed_responses
