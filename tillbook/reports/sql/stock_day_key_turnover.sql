SELECT department, oper_day, product_num, product_name, product_type, measure_unit, document,
    transaction_type, (sum(coalesce(amount, 0)) OVER same_key)::DECIMAL(18, 3) AS turnover
FROM ${distinct_moves}
WINDOW same_key AS (PARTITION BY department, oper_day, product_num, transaction_type)
QUALIFY move_id = min(move_id) OVER same_key
