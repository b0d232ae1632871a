-- Every feed row, copies included, with its number and, for a monthly code, its period.
SELECT *,
       CASE WHEN regexp_full_match(value_raw,
                '[[:space:]]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[[:space:]]*')
            THEN TRY_CAST(value_raw AS DECIMAL(28, 8)) END AS value,
       tab_code || area_code || category_code || time_code IS NOT NULL AS has_codes
FROM cell_feed LEFT JOIN calendar USING (time_code)
