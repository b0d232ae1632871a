SELECT dataset_id, tab_code, area_code, category_code, time_code, value, value_raw,
       CASE WHEN regexp_full_match(value_raw,
                '[[:space:]]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[[:space:]]*')
            THEN TRY_CAST(value_raw AS DECIMAL(28, 8)) END AS parsed_value,
       CASE WHEN value IS NULL THEN 'lost' WHEN parsed_value IS NULL THEN 'unbacked'
            ELSE 'differs' END AS finding
FROM raw_cells
WHERE value IS DISTINCT FROM parsed_value
