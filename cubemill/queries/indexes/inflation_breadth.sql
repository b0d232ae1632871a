SELECT dataset_id, area_code, period, count(*)::INT AS categories,
       count(*) FILTER (rate > 0)::INT AS rising, count(*) FILTER (rate < 0)::INT AS falling,
       median(rate) AS median_yoy_pct
FROM yearly_rates
GROUP BY dataset_id, area_code, period
