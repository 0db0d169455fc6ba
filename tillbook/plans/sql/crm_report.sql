SELECT l.banquet, l.close_time, d.delivery_close_time, d.delivery_customer_name, d.delivery_phone,
    d.delivery_customer_phone, d.delivery_email, l.delivery_service_type, l.department,
    l.order_num, l.table_num, l.order_discount_type, l.pay_types_combo, l.origin_name,
    sum(l.dish_sum_int)::DECIMAL(18, 2) AS dish_sum_int,
    sum(l.discount_sum)::DECIMAL(18, 2) AS discount_sum,
    sum(l.product_cost)::DECIMAL(18, 2) AS product_cost,
    max(l.line_id) AS line_id
FROM ${live_lines} l
LEFT JOIN ${current_deliveries} d USING (order_id)
WHERE l.open_date BETWEEN '2024-01-01' AND '2024-03-04'
GROUP BY ALL
