WITH codes AS (
    SELECT time_code, period, count(*) AS cells, count(DISTINCT dataset_id) AS datasets
    FROM feed_cells WHERE time_code IS NOT NULL GROUP BY ALL
)
SELECT time_code,
       CASE WHEN time_code[1:4] SIMILAR TO '[0-9]{4}' THEN time_code[1:4]::INT END AS year_part,
       CASE WHEN time_code[7:8] SIMILAR TO '[0-9]{2}' THEN time_code[7:8]::INT END AS month_part,
       CASE WHEN year_part >= 1 AND month_part BETWEEN 1 AND 12
            THEN make_date(year_part, month_part, 1) END AS staged_period,
       CASE WHEN period IS NOT NULL THEN 'monthly'
            WHEN staged_period IS NOT NULL THEN 'misleading'
            ELSE 'undated' END AS verdict,
       cells, datasets
FROM codes
