WITH lines AS (
    SELECT department, oper_day,
        delivery_service_type = 'COURIER' AS courier, delivery_service_type = 'PICKUP' AS pickup,
        coalesce(dish_sum_int, 0) AS sold, coalesce(discount_sum, 0) AS waived,
        coalesce(product_cost, 0) AS cost
    FROM ${site_day_lines}
)
SELECT department, oper_day,
    sum(sold)::DECIMAL(18, 2) AS revenue,
    sum(waived)::DECIMAL(18, 2) AS discount,
    sum(cost)::DECIMAL(18, 2) AS product_cost,
    (sum(sold) FILTER (courier))::DECIMAL(18, 2) AS revenue_courier,
    (sum(waived) FILTER (courier))::DECIMAL(18, 2) AS discount_courier,
    (sum(cost) FILTER (courier))::DECIMAL(18, 2) AS product_cost_courier,
    (sum(sold) FILTER (pickup))::DECIMAL(18, 2) AS revenue_pickup,
    (sum(waived) FILTER (pickup))::DECIMAL(18, 2) AS discount_pickup,
    (sum(cost) FILTER (pickup))::DECIMAL(18, 2) AS product_cost_pickup
FROM lines
GROUP BY ALL
