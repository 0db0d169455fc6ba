WITH nights AS (
    SELECT unnest(generate_series(DATE '2024-01-02', DATE '2024-03-05', INTERVAL 1 DAY))::DATE
        AS run_day
)
SELECT department, max(oper_day) AS oper_day, product_num,
    first(product_name ORDER BY move_id) AS product_name,
    first(product_type ORDER BY move_id) AS product_type,
    first(measure_unit ORDER BY move_id) AS measure_unit,
    document, transaction_type, sum(coalesce(amount, 0))::DECIMAL(18, 3) AS turnover, run_day
FROM ${keyed_moves}
JOIN nights ON received_at < run_day AND accounting_day BETWEEN run_day - 7 AND run_day - 1
GROUP BY department, product_num, document, transaction_type, key_day, run_day
QUALIFY run_day
    = max(run_day) OVER (PARTITION BY department, product_num, document, transaction_type, key_day)
