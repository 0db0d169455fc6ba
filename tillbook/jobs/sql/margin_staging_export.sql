SELECT department, oper_day, if(s.revenue IS NULL, 'insert', 'update') AS action,
    l.revenue, l.discount, l.product_cost, s.revenue AS stored_revenue
FROM ${site_day_sales} l
LEFT JOIN margin_stored s USING (department, oper_day)
WHERE s.revenue IS NULL
    OR l.revenue <> s.revenue OR l.discount <> s.discount OR l.product_cost <> s.product_cost
