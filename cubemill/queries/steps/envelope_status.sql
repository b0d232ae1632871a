SELECT endpoint, body_status, count(*) AS responses
FROM classed_responses
WHERE reason = 'status'
GROUP BY ALL
