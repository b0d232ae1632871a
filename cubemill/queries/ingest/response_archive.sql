SELECT DISTINCT dataset_id, run_at, endpoint, start_position, attempt,
       date_trunc('month', make_timestamp(epoch_us(run_at)))::DATE AS run_month,
       http_status, received_at, strlen(body) AS body_bytes, sha256(body) AS body_sha256
FROM api_responses
