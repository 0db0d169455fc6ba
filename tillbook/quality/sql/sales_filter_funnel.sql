SELECT department,
    CASE
        WHEN (open_date >= '2024-01-01' AND open_date < '2024-03-04') IS NOT TRUE THEN 'out_of_period'
        WHEN order_deleted IS DISTINCT FROM 'NOT_DELETED' THEN 'order_deleted'
        WHEN deleted_with_writeoff IS DISTINCT FROM 'NOT_DELETED' THEN 'line_deleted'
        WHEN storned IS DISTINCT FROM 'FALSE' THEN 'reversed'
        WHEN (order_type IN ('Delivery by courier', 'Доставка самовывоз')) IS NOT TRUE
            THEN 'other_order_type'
        WHEN coalesce(department, '') = '' THEN 'no_department'
        ELSE 'kept'
    END AS outcome,
    count(*) AS line_count, count(DISTINCT order_id) AS orders_count,
    sum(coalesce(dish_sum_int, 0))::DECIMAL(18, 2) AS revenue
FROM order_lines
GROUP BY ALL
