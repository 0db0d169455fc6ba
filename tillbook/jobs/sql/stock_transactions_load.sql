WITH loaded AS (
    SELECT department, max(oper_day) AS oper_day, product_num,
        first(product_name ORDER BY move_id) AS product_name,
        first(product_type ORDER BY move_id) AS product_type,
        first(measure_unit ORDER BY move_id) AS measure_unit,
        document, transaction_type, sum(coalesce(amount, 0))::DECIMAL(18, 3) AS turnover
    FROM ${keyed_moves}
    WHERE accounting_day >= '2024-01-01' AND accounting_day < '2024-03-04' AND (
        product_num IN (SELECT product_num FROM prep_items_ref)
        OR NOT EXISTS (SELECT 1 FROM prep_items_ref)
    )
    GROUP BY department, product_num, document, transaction_type, key_day
)
SELECT * FROM loaded
UNION ALL
SELECT department, oper_day, product_num, product_name, product_type, measure_unit, document,
    transaction_type, store_in_out
FROM stock_tx_stored s
WHERE NOT EXISTS (
    SELECT 1 FROM loaded l
    WHERE l.department IS NOT DISTINCT FROM s.department
        AND l.product_num IS NOT DISTINCT FROM s.product_num
        AND l.document IS NOT DISTINCT FROM s.document
        AND l.transaction_type IS NOT DISTINCT FROM s.transaction_type
        AND (l.document IS NOT NULL OR l.oper_day IS NOT DISTINCT FROM s.oper_day)
)
