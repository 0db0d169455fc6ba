WITH stored AS (SELECT * REPLACE (nullif(document, '') AS document) FROM stock_tx_stored)
SELECT department, oper_day, product_num, product_name, product_type, measure_unit, document,
    transaction_type, store_in_out AS turnover, updated_at, count(*) OVER same_key - 1 AS rows_removed
FROM stored
WINDOW same_key AS (
    PARTITION BY department, product_num, document, transaction_type,
        CASE WHEN document IS NULL THEN oper_day END
)
QUALIFY row_number() OVER (
    same_key ORDER BY updated_at DESC, store_in_out DESC, oper_day DESC NULLS LAST,
        product_name DESC NULLS LAST, product_type DESC NULLS LAST, measure_unit DESC NULLS LAST
) = 1
