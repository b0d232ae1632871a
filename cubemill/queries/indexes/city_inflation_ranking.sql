SELECT dataset_id, category_code, period,
       row_number() OVER (rivals ORDER BY round(rate, 9) DESC, area_code)::INT AS city_rank,
       area_code, rate AS yoy_pct, count(*) OVER rivals::INT AS ranked_cities
FROM yearly_rates
WHERE area_code <> '00000'
WINDOW rivals AS (PARTITION BY dataset_id, category_code, period)
QUALIFY city_rank <= 5
