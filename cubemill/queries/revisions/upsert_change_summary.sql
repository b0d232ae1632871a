SELECT dataset_id, count(*) FILTER (loaded_at IS NULL) AS inserted,
       count(loaded_at) FILTER (sent.value IS NOT DISTINCT FROM kept.value) AS unchanged,
       count(*) FILTER (sent.value <> kept.value) AS revised,
       count(loaded_at) FILTER (kept.value IS NULL AND sent.value IS NOT NULL) AS filled,
       count(*) FILTER (kept.value IS NOT NULL AND sent.value IS NULL) AS blanked
FROM newest_cells AS sent
LEFT JOIN raw_cells AS kept USING (dataset_id, tab_code, area_code, category_code, time_code)
GROUP BY dataset_id
