WITH days AS (
    SELECT department, oper_day, coalesce(s.revenue, 0) AS revenue,
        coalesce(discount, 0) AS discount, coalesce(product_cost, 0) AS product_cost,
        coalesce(fot_povar + fot_kur + fot_ofis + fot_uborsh, 0)::DECIMAL(18, 2) AS labour,
        coalesce(reklama_budget + fot_reklamy, 0)::DECIMAL(18, 2) AS advertising,
        s.revenue IS NOT NULL AS has_sales, fot_kur IS NOT NULL AS has_payroll
    FROM ${site_day_sales} s
    FULL JOIN ${payroll_money} USING (department, oper_day)
)
SELECT * EXCLUDE (has_sales, has_payroll),
    (revenue - discount - product_cost - labour - advertising)::DECIMAL(18, 2) AS profit,
    has_sales, has_payroll
FROM days
