WITH sums AS (
    SELECT date_trunc('month', oper_day)::DATE AS month_start,
        if(delivery_service_type IN ('COURIER', 'PICKUP'), delivery_service_type, 'OTHER') AS service,
        department,
        sum(coalesce(dish_sum_int, 0) - coalesce(discount_sum, 0))::DECIMAL(18, 2) AS net_revenue,
        (net_revenue - sum(coalesce(product_cost, 0)))::DECIMAL(18, 2) AS gross_margin
    FROM ${site_day_lines}
    GROUP BY 1, 2, 3
)
SELECT *, CASE WHEN net_revenue > 0 THEN gross_margin::DOUBLE / net_revenue END AS margin_rate,
    (rank() OVER (PARTITION BY month_start, service ORDER BY gross_margin DESC))::INT AS margin_rank
FROM sums
