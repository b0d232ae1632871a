WITH centred AS (
    SELECT *, median(change::DECIMAL(34, 10)) OVER series AS usual
    FROM monthly_changes
    WINDOW series AS (PARTITION BY dataset_id, area_code, category_code)
    QUALIFY count(*) OVER series >= 12
),
scaled AS (
    SELECT *, median(abs(change - usual))
                  OVER (PARTITION BY dataset_id, area_code, category_code) AS deviation
    FROM centred
)
SELECT dataset_id, area_code, category_code, period, change::DECIMAL(38, 8) AS change_points,
       usual::DOUBLE AS usual_change, deviation::DOUBLE AS spread
FROM scaled
WHERE abs(change - usual) > 10 * greatest(deviation, 0.1)
