WITH lagged AS (
    SELECT area_code, (period + to_months(lag_months))::DATE AS period, lag_months, unemployment_pct
    FROM (SELECT *, unnest([0, 3, 6, 12]) AS lag_months FROM unemployment)
)
SELECT dataset_id, area_code, category_code, lag_months, count(*)::INT AS pairs,
       CASE WHEN count(DISTINCT round(rate, 9)) > 1
             AND count(DISTINCT round(unemployment_pct, 9)) > 1
            THEN corr(rate, unemployment_pct) END AS correlation
FROM yearly_rates JOIN lagged USING (area_code, period)
GROUP BY ALL
HAVING count(*) >= 12
