SELECT dataset_id, area_code, category_code, count(*)::INT AS pairs,
       regr_slope(rate, unemployment_pct) AS slope,
       regr_intercept(rate, unemployment_pct) AS intercept,
       CASE WHEN count(DISTINCT round(rate, 9)) > 1 THEN corr(rate, unemployment_pct) ** 2 END
           AS r_squared
FROM yearly_rates JOIN unemployment USING (area_code, period)
GROUP BY ALL
HAVING count(*) >= 12 AND count(DISTINCT unemployment_pct) > 1
