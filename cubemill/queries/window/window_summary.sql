SELECT dataset_id, count(time_code)::INT AS month_count,
       max(time_code) AS newest_code, min(time_code) AS oldest_code,
       count(time_code) < 60 AS is_short, count(DISTINCT period)::INT AS true_months
FROM (SELECT DISTINCT dataset_id FROM catalog_members)
LEFT JOIN window_places USING (dataset_id)
LEFT JOIN calendar USING (time_code)
GROUP BY dataset_id
