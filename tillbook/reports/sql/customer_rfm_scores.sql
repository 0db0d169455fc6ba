WITH customers AS (
    SELECT customer, (DATE '2024-03-05' - max(d.open_date))::INT AS recency_days,
        count(DISTINCT order_id) AS order_count,
        sum(coalesce(dish_sum_int, 0) - coalesce(discount_sum, 0))::DECIMAL(18, 2) AS net_spend
    FROM ${customer_orders} d
    JOIN ${live_lines} USING (order_id)
    WHERE d.open_date < '2024-03-05'
    GROUP BY ALL
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY net_spend) - 1) // count(*) OVER ())::INT AS m_score
FROM customers
