WITH accepted AS (
    SELECT * FROM ${landed_sales_rows}
    WHERE report = 'margin' AND delivery_type IN ('ALL', 'COURIER', 'PICKUP')
        AND department <> '' AND day_text <> ''
    QUALIFY NOT bool_or(
        oper_day IS NULL OR revenue IS NULL OR discount IS NULL OR product_cost IS NULL
    ) OVER (PARTITION BY response_id)
), last_per_type AS (
    SELECT * FROM accepted
    QUALIFY row_number() OVER (
        PARTITION BY department, oper_day, delivery_type ORDER BY response_id DESC, position DESC
    ) = 1
)
SELECT department, oper_day,
    coalesce(max(revenue) FILTER (delivery_type = 'ALL'), 0) AS revenue,
    coalesce(max(discount) FILTER (delivery_type = 'ALL'), 0) AS discount,
    coalesce(max(product_cost) FILTER (delivery_type = 'ALL'), 0) AS product_cost,
    max(revenue) FILTER (delivery_type = 'COURIER') AS revenue_courier,
    max(discount) FILTER (delivery_type = 'COURIER') AS discount_courier,
    max(product_cost) FILTER (delivery_type = 'COURIER') AS product_cost_courier,
    max(revenue) FILTER (delivery_type = 'PICKUP') AS revenue_pickup,
    max(discount) FILTER (delivery_type = 'PICKUP') AS discount_pickup,
    max(product_cost) FILTER (delivery_type = 'PICKUP') AS product_cost_pickup,
    arg_max(fetched_at, response_id) AS updated_at
FROM last_per_type
GROUP BY ALL
