SELECT order_id, 'no_lines' AS problem, department, open_date
FROM ${current_deliveries}
WHERE order_id NOT IN (SELECT order_id FROM order_lines)
UNION ALL
SELECT order_id, 'no_delivery', department, open_date
FROM order_lines
WHERE delivery_service_type IN ('COURIER', 'PICKUP')
    AND order_id NOT IN (SELECT order_id FROM deliveries)
QUALIFY line_id = min(line_id) OVER (PARTITION BY order_id)
