SELECT department, oper_day, discount_type, count(DISTINCT order_id) AS orders_count,
    sum(coalesce(dish_sum_int, 0))::DECIMAL(18, 2) AS revenue,
    sum(coalesce(discount_sum, 0))::DECIMAL(18, 2) AS discount_sum
FROM ${courier_or_pickup_lines}
WHERE oper_day >= '2024-01-01' AND oper_day < '2024-03-04' AND department <> ''
GROUP BY ALL
