WITH RECURSIVE
links AS MATERIALIZED (
    SELECT dataset_id, category_code, one.area_code, other.area_code AS neighbour
    FROM monthly_changes AS one
    JOIN monthly_changes AS other USING (dataset_id, category_code, period)
    WHERE '00000' NOT IN (one.area_code, other.area_code)
    GROUP BY ALL
    HAVING count(*) >= 24
       AND min(one.change) < max(one.change) AND min(other.change) < max(other.change)
       AND round(corr(one.change, other.change), 9) >= 0.8
),
reached AS (
    SELECT dataset_id, category_code, area_code AS origin, area_code
    FROM index_cells WHERE area_code <> '00000'
    UNION
    SELECT dataset_id, category_code, origin, neighbour
    FROM reached JOIN links USING (dataset_id, category_code, area_code)
)
SELECT dataset_id, origin AS area_code, category_code,
       min(reached.area_code) AS group_code, count(*)::INT AS group_size
FROM reached
GROUP BY dataset_id, origin, category_code
