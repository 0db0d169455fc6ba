SELECT *, open_date AS oper_day, hour(open_time)::INT AS hour,
    coalesce(
        nullif(regexp_replace(order_discount_type, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), ''),
        'Без скидки'
    ) AS discount_type
FROM order_lines
WHERE order_deleted = 'NOT_DELETED' AND deleted_with_writeoff = 'NOT_DELETED' AND storned = 'FALSE'
