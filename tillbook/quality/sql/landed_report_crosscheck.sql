WITH hourly AS (
    SELECT department, oper_day, sum(revenue)::DECIMAL(18, 2) AS hourly_revenue
    FROM ${landed_hourly_load} GROUP BY ALL
), discount AS (
    SELECT department, oper_day, sum(revenue)::DECIMAL(18, 2) AS discount_revenue
    FROM ${landed_discount_load} GROUP BY ALL
)
SELECT department, oper_day,
    CASE
        WHEN discount_revenue IS NULL THEN 'hourly_only'
        WHEN hourly_revenue IS NULL THEN 'discount_only'
        WHEN hourly_revenue <> discount_revenue THEN 'differs'
    END AS status,
    hourly_revenue, discount_revenue,
    (coalesce(hourly_revenue, 0) - coalesce(discount_revenue, 0))::DECIMAL(18, 2) AS difference
FROM hourly
FULL JOIN discount USING (department, oper_day)
WHERE status IS NOT NULL
