SELECT dataset_id, tab_code, area_code, category_code, time_code,
       kept.value AS stored_value, sent.value AS new_value, run_at
FROM newest_cells AS sent
JOIN raw_cells AS kept USING (dataset_id, tab_code, area_code, category_code, time_code)
JOIN (SELECT dataset_id, min(time_code) AS oldest FROM window_places GROUP BY ALL)
     USING (dataset_id)
WHERE period IS NOT NULL AND time_code < oldest AND loaded_at < run_at
  AND sent.value IS DISTINCT FROM kept.value
