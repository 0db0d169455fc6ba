WITH loads AS (
    SELECT department, oper_day, isodow(oper_day)::INT AS weekday, hour,
        count(DISTINCT order_id) AS orders
    FROM ${courier_or_pickup_lines}
    WHERE department IS NOT NULL AND oper_day IS NOT NULL AND hour IS NOT NULL
    GROUP BY ALL
), days AS (
    SELECT department, weekday, count(DISTINCT oper_day) AS trading_days FROM loads GROUP BY ALL
)
SELECT department, weekday, hour, trading_days, sum(orders) / trading_days AS mean_orders,
    max(orders) AS max_orders,
    row_number() OVER (PARTITION BY department, weekday ORDER BY sum(orders) DESC, hour) = 1 AS is_peak
FROM loads
JOIN days USING (department, weekday)
GROUP BY department, weekday, hour, trading_days
