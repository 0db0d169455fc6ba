SELECT (row_number() OVER (
        ORDER BY oper_day, department, product_num, document, transaction_type, store_in_out
    ))::INT AS position,
    department, oper_day, product_num, document, transaction_type, store_in_out AS turnover
FROM stock_tx_stored
WHERE oper_day >= '2024-01-01' AND oper_day < '2024-03-04'
QUALIFY position <= 10
