-- The attempts that a client gets to: all before them are there and retryable.
SELECT * FROM classed_responses
WHERE attempt BETWEEN 1 AND 5
QUALIFY attempt - 1 = count(*) FILTER (outcome = 'retryable') OVER (
    PARTITION BY dataset_id, run_at, endpoint, start_position
    ORDER BY attempt ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
