SELECT department, origin_name, pay_types_combo, count(DISTINCT order_id) AS orders_count,
    sum(dish_sum_int)::DECIMAL(18, 2) AS dish_sum_int,
    sum(discount_sum)::DECIMAL(18, 2) AS discount_sum,
    sum(product_cost)::DECIMAL(18, 2) AS product_cost
FROM ${live_lines}
WHERE open_date > '2024-01-01' AND open_date <= '2024-03-04'
    AND banquet = 'FALSE' AND origin_name IS DISTINCT FROM 'Тест' AND pay_types_combo <> ''
GROUP BY ALL
