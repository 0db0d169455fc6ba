WITH loaded AS (
    SELECT * FROM ${stream_margin_daily} WHERE oper_day >= '2024-01-01' AND oper_day < '2024-03-04'
)
SELECT department, oper_day,
    coalesce(l.revenue, s.revenue) AS revenue,
    coalesce(l.discount, s.discount) AS discount,
    coalesce(l.product_cost, s.product_cost) AS product_cost,
    coalesce(l.revenue_courier, s.revenue_courier) AS revenue_courier,
    coalesce(l.discount_courier, s.discount_courier) AS discount_courier,
    coalesce(l.product_cost_courier, s.product_cost_courier) AS product_cost_courier,
    coalesce(l.revenue_pickup, s.revenue_pickup) AS revenue_pickup,
    coalesce(l.discount_pickup, s.discount_pickup) AS discount_pickup,
    coalesce(l.product_cost_pickup, s.product_cost_pickup) AS product_cost_pickup
FROM loaded l
FULL JOIN margin_stored s USING (department, oper_day)
