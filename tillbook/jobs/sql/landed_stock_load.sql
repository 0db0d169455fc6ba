WITH accepted AS (
    SELECT * REPLACE (nullif(document, '') AS document),
        CASE WHEN coalesce(document, '') = '' THEN oper_day END AS key_day
    FROM ${landed_stock_rows}
    QUALIFY NOT bool_or(amount IS NULL OR oper_day IS NULL AND day_text IS NOT NULL)
        OVER (PARTITION BY response_id)
)
SELECT department, max(oper_day) AS oper_day, product_num,
    first(product_name ORDER BY position) AS product_name,
    first(product_type ORDER BY position) AS product_type,
    first(measure_unit ORDER BY position) AS measure_unit,
    document, transaction_type, sum(amount)::DECIMAL(18, 3) AS turnover, fetched_at AS updated_at
FROM accepted
GROUP BY department, product_num, document, transaction_type, key_day, response_id, fetched_at
QUALIFY response_id = max(response_id)
    OVER (PARTITION BY department, product_num, document, transaction_type, key_day)
