SELECT department, oper_day, hour, count(DISTINCT order_id) AS orders_count,
    sum(coalesce(dish_sum_int, 0))::DECIMAL(18, 2) AS revenue,
    sum(coalesce(discount_sum, 0))::DECIMAL(18, 2) AS discount
FROM ${courier_or_pickup_lines}
WHERE oper_day >= '2024-01-01' AND oper_day < '2024-03-04'
    AND department IS NOT NULL AND open_time IS NOT NULL
GROUP BY ALL
