SELECT response_id, position, department, oper_day, product_num, document, transaction_type,
    amount AS turnover
FROM ${landed_stock_rows}
WHERE position <= 10
