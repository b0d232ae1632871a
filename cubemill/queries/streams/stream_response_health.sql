SELECT endpoint, time_bucket(INTERVAL 15 MINUTE, received_at) - to_minutes(back) AS window_start,
       count(*) FILTER (outcome = 'ok') AS ok_responses,
       count(*) FILTER (outcome = 'retryable') AS retryable_responses,
       count(*) FILTER (outcome = 'fatal') AS fatal_responses,
       max(elapsed_ms) AS max_elapsed_ms
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM classed_responses)
GROUP BY endpoint, window_start
