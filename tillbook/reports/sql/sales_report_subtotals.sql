SELECT CASE grouping(oper_day, hour, department)
        WHEN 0 THEN 'detail' WHEN 1 THEN 'hour' WHEN 3 THEN 'day' ELSE 'total'
    END AS level,
    oper_day, hour, department, count(DISTINCT order_id) AS orders_count,
    sum(coalesce(dish_sum_int, 0))::DECIMAL(18, 2) AS revenue,
    sum(coalesce(discount_sum, 0))::DECIMAL(18, 2) AS discount
FROM ${live_lines}
GROUP BY ROLLUP (oper_day, hour, department)
HAVING count(*) > 0
