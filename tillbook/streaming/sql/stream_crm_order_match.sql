WITH sold AS (
    SELECT order_id, first(department ORDER BY line_id) AS department, count(*) AS line_count,
        sum(coalesce(dish_sum_int, 0))::DECIMAL(18, 2) AS dish_sum_int,
        sum(coalesce(discount_sum, 0))::DECIMAL(18, 2) AS discount_sum,
        sum(coalesce(product_cost, 0))::DECIMAL(18, 2) AS product_cost
    FROM ${live_lines}
    GROUP BY ALL
)
SELECT sold.*, revision, delivery_customer_name, delivery_phone, delivery_close_time
FROM sold
LEFT JOIN ${current_deliveries} USING (order_id)
