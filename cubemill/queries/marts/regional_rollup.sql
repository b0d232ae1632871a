WITH cities AS (
    SELECT dataset_id, category_code, period, value, unnest(['region', 'all']) AS grain,
           unnest([coalesce(survey_areas.region_code, 'unknown'), 'all']) AS region_code
    FROM index_cells LEFT JOIN survey_areas USING (area_code)
    WHERE area_code <> '00000'
)
SELECT dataset_id, category_code, period, grain, region_code, count(*)::INT AS cities,
       avg(value) AS mean_index, min(value) AS min_index, max(value) AS max_index
FROM cities
GROUP BY ALL
