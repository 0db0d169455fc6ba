WITH kept AS (
    SELECT *, count(*) OVER (PARTITION BY response_id, department, oper_day, discount_type) AS copies
    FROM ${landed_sales_rows}
    WHERE report = 'discount' AND department <> '' AND day_text <> ''
)
SELECT department, oper_day, discount_type, orders_count, revenue, discount AS discount_sum,
    fetched_at AS updated_at
FROM kept
WHERE response_id NOT IN (
    SELECT response_id FROM kept
    WHERE copies > 1
        OR oper_day IS NULL OR orders_count IS NULL OR revenue IS NULL OR discount IS NULL
)
QUALIFY response_id = max(response_id) OVER (PARTITION BY department, oper_day, discount_type)
