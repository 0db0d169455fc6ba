SELECT department, oper_day, product_num, product_name, product_type, measure_unit, document,
    transaction_type, sum(coalesce(amount, 0))::DECIMAL(18, 3) AS turnover
FROM ${distinct_moves}
WHERE accounting_day >= '2024-01-01' AND accounting_day < '2024-03-04'
GROUP BY ALL
