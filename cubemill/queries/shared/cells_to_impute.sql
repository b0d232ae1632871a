-- The null and the held-out index values of the series that have enough visible ones.
WITH marked AS (
    SELECT *, (year(period) * 12 + month(period) + coalesce(list_sum(
                  regexp_extract_all(area_code, '[0-9]')::INT[]), 0)) % 11 = 0 AS hidden,
           CASE WHEN NOT hidden THEN value END AS visible
    FROM index_rows
)
SELECT dataset_id, area_code, category_code, period, value AS actual_value,
       lag(visible IGNORE NULLS) OVER (series ORDER BY period) AS previous_value
FROM marked
WINDOW series AS (PARTITION BY dataset_id, area_code, category_code)
QUALIFY count(visible) OVER series >= 24 AND visible IS NULL
