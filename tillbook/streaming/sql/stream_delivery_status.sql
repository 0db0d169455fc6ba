SELECT order_id, revision, department, delivery_courier,
    CASE
        WHEN delivery_close_time IS NOT NULL THEN 'closed'
        WHEN delivery_actual_time IS NOT NULL THEN 'delivered'
        WHEN delivery_send_time IS NOT NULL THEN 'on_way'
        WHEN delivery_cooking_finish_time IS NOT NULL THEN 'cooked'
        ELSE 'open'
    END AS status,
    coalesce(
        delivery_close_time, delivery_actual_time, delivery_send_time,
        delivery_cooking_finish_time, open_time
    ) AS status_time,
    delivery_actual_time > delivery_expected_time AS is_late
FROM ${current_deliveries}
