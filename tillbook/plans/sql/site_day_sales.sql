SELECT department, oper_day,
    sum(coalesce(dish_sum_int, 0))::DECIMAL(18, 2) AS revenue,
    sum(coalesce(discount_sum, 0))::DECIMAL(18, 2) AS discount,
    sum(coalesce(product_cost, 0))::DECIMAL(18, 2) AS product_cost
FROM ${site_day_lines}
GROUP BY ALL
