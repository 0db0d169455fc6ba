WITH stated AS (
    SELECT *, [revenue, discount, product_cost] AS figures FROM ${landed_sales_rows}
    WHERE report = 'margin' AND delivery_type = 'ALL' AND department <> '' AND oper_day IS NOT NULL
        AND revenue IS NOT NULL AND discount IS NOT NULL AND product_cost IS NOT NULL
    QUALIFY position = max(position) OVER (PARTITION BY response_id, department, oper_day)
), changed AS (
    SELECT * FROM stated
    QUALIFY figures
        IS DISTINCT FROM lag(figures) OVER (PARTITION BY department, oper_day ORDER BY response_id)
)
SELECT department, oper_day, (row_number() OVER history)::INT AS version,
    revenue, discount, product_cost,
    fetched_at AS valid_from, lead(fetched_at) OVER history AS valid_to
FROM changed
WINDOW history AS (PARTITION BY department, oper_day ORDER BY response_id)
