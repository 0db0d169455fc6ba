WITH lines AS (SELECT *, date_trunc('week', oper_day)::DATE AS week_start FROM ${site_day_lines}),
weeks AS (SELECT department, week_start, count(DISTINCT order_id) AS orders FROM lines GROUP BY ALL),
types AS (
    SELECT department, week_start, discount_type, count(DISTINCT order_id) AS orders_count,
        sum(coalesce(dish_sum_int, 0))::DECIMAL(18, 2) AS revenue,
        sum(coalesce(discount_sum, 0))::DECIMAL(18, 2) AS discount_sum,
        sum(coalesce(dish_sum_int, 0) - coalesce(discount_sum, 0) - coalesce(product_cost, 0))
            ::DECIMAL(18, 2) AS gross_margin
    FROM lines
    GROUP BY ALL
)
SELECT types.*, CASE WHEN revenue > 0 THEN discount_sum::DOUBLE / revenue END AS discount_rate,
    orders_count / orders AS order_share
FROM types
JOIN weeks USING (department, week_start)
