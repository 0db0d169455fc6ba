WITH centred AS (
    SELECT department, oper_day, revenue,
        median(revenue::DECIMAL(30, 4)) OVER (PARTITION BY department, isodow(oper_day)) AS usual
    FROM ${site_day_sales}
), spread_out AS (
    SELECT *, median(abs(revenue - usual)) OVER weekdays AS distance, count(*) OVER weekdays AS days
    FROM centred
    WINDOW weekdays AS (PARTITION BY department, isodow(oper_day))
)
SELECT department, oper_day, revenue, usual::DOUBLE AS usual_revenue, distance::DOUBLE AS spread,
    (revenue - usual)::DOUBLE / distance AS score
FROM spread_out
WHERE days >= 5 AND distance > 0 AND abs(revenue - usual) > 5 * distance
