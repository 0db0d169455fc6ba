SELECT department, oper_day,
    sum(coalesce(dish_sum_int, 0))::DECIMAL(18, 2) AS revenue,
    sum(coalesce(discount_sum, 0))::DECIMAL(18, 2) AS discount,
    sum(coalesce(product_cost, 0))::DECIMAL(18, 2) AS product_cost,
    count(*) FILTER (late) AS late_lines,
    (sum(coalesce(dish_sum_int, 0)) FILTER (late))::DECIMAL(18, 2) AS late_revenue
FROM (SELECT *, received_at >= oper_day + INTERVAL 28 HOURS AS late FROM ${site_day_lines})
GROUP BY ALL
HAVING bool_or(late)
