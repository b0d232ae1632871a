WITH cells AS (
    SELECT dataset_id, run_at, start_position,
           generate_subscripts(cells, 1) AS place, unnest(cells) AS cell
    FROM data_pages
),
texts AS (
    SELECT dataset_id, run_at, start_position, place::INT AS cell_no,
           cell ->> '/@tab' AS tab_code, cell ->> '/@area' AS area_code,
           cell ->> '/@cat01' AS category_code, cell ->> '/@time' AS time_code,
           cell ->> '/$' AS value_raw, cell ->> '/@unit' AS unit
    FROM cells
)
SELECT * EXCLUDE (value_raw, unit),
       CASE WHEN regexp_full_match(value_raw,
                '[[:space:]]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[[:space:]]*')
            THEN TRY_CAST(value_raw AS DECIMAL(28, 8)) END AS value,
       value_raw, unit
FROM texts
