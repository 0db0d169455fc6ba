SELECT order_id, revision, delivery_cooking_finish_time, open_time, delivery_print_time,
    delivery_send_time, delivery_actual_time, delivery_close_time, delivery_expected_time,
    open_date, delivery_source_key, delivery_comment, department, delivery_region,
    delivery_number, delivery_customer_name, delivery_phone, delivery_address, delivery_courier
FROM deliveries
WHERE open_date BETWEEN '2024-01-01' AND '2024-03-04'
    AND delivery_cooking_finish_time IS NOT NULL
    AND delivery_courier <> 'Самовывоз'
    AND order_id IN (SELECT order_id FROM ${live_lines})
