SELECT dataset_id, run_at, endpoint, start_position,
       CASE WHEN bool_or(tried.outcome = 'ok') THEN 'answered'
            WHEN bool_or(tried.outcome = 'fatal') THEN 'fatal'
            WHEN count(attempt) = 5 THEN 'exhausted'
            ELSE 'lost' END AS outcome,
       count(attempt)::INT AS attempts_used,
       coalesce(sum([1, 2, 4, 8, 0][attempt]) FILTER (tried.outcome = 'retryable'), 0)::INT
           AS backoff_seconds,
       coalesce(sum(elapsed_ms), 0)::BIGINT AS total_elapsed_ms
FROM (SELECT DISTINCT dataset_id, run_at, endpoint, start_position FROM api_responses)
LEFT JOIN reached_attempts AS tried USING (dataset_id, run_at, endpoint, start_position)
GROUP BY dataset_id, run_at, endpoint, start_position
