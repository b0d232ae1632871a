SELECT value_raw, count(*) AS delivered_rows, value FROM delivered GROUP BY ALL
