WITH published AS (
    SELECT *, TRY_CAST(time_code[1:4] AS INT) * 12 AS december,
           CASE time_code[5:] WHEN '000000' THEN [1, 12] WHEN '100000' THEN [4, 15]
                ELSE TRY_CAST([time_code[7:8], time_code[9:10]] AS INT[]) END AS ends
    FROM raw_cells
    WHERE tab_code = '1' AND value IS NOT NULL
      AND time_code SIMILAR TO '[0-9]{4}([01]00000|00(0[1-9]|1[0-2]){2})'
)
SELECT whole.dataset_id, whole.area_code, whole.category_code, time_code,
       whole.value AS published_value,
       CASE WHEN count(part.value) = ends[2] - ends[1] + 1 THEN avg(part.value) END AS monthly_mean,
       CASE WHEN monthly_mean IS NULL THEN 'unchecked'
            WHEN round(abs(monthly_mean - whole.value), 9) <= 0.1 THEN 'match'
            ELSE 'mismatch' END AS verdict
FROM published AS whole
LEFT JOIN index_cells AS part
       ON part.dataset_id = whole.dataset_id AND part.area_code = whole.area_code
      AND part.category_code = whole.category_code
      AND year(period) * 12 + month(period) - december BETWEEN ends[1] AND ends[2]
WHERE december > 0 AND ends[1] < ends[2]
GROUP BY whole.dataset_id, whole.area_code, whole.category_code, time_code, whole.value, ends
