SELECT department, oper_day, hour, count(DISTINCT order_id) AS orders_count,
    sum(coalesce(dish_sum_int, 0))::DECIMAL(18, 2) AS revenue,
    sum(coalesce(discount_sum, 0))::DECIMAL(18, 2) AS discount
FROM ${courier_or_pickup_lines}
WHERE department IS NOT NULL AND hour IS NOT NULL AND received_at::DATE - oper_day <= 7
GROUP BY ALL
