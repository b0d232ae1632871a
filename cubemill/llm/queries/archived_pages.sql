WITH payloads AS (
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS digest,
        min(page_id) OVER (PARTITION BY payload) AS original
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
), digits AS (
    -- Five hexadecimal digits hold four of base 32.
    SELECT *, (('0x' || substr(digest, place // 4 * 5 + 1, 5))::BIGINT >> (15 - place % 4 * 5)) & 31 AS digit
    FROM (SELECT *, unnest(range(32)) AS place FROM payloads)
)
SELECT page_id, payload_bytes,
    string_agg(substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', digit + 1, 1), '' ORDER BY place) AS payload_digest,
    CASE WHEN page_id = original THEN 'response' ELSE 'revisit' END AS record_type,
    nullif(original, page_id) AS refers_to
FROM digits
GROUP BY page_id, payload_bytes, original
