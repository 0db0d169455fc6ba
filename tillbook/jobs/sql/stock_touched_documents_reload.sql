SELECT department, max(oper_day) AS oper_day, product_num,
    first(product_name ORDER BY move_id) AS product_name,
    first(product_type ORDER BY move_id) AS product_type,
    first(measure_unit ORDER BY move_id) AS measure_unit,
    document, transaction_type, sum(coalesce(amount, 0))::DECIMAL(18, 3) AS turnover
FROM ${keyed_moves}
GROUP BY department, product_num, document, transaction_type, key_day
HAVING max(received_at) >= '2024-02-26'
