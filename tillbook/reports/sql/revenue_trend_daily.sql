WITH sales AS (SELECT * FROM ${site_day_sales} WHERE oper_day BETWEEN '2024-01-01' AND '2024-03-04'),
calendar AS (
    SELECT department,
        unnest(generate_series(DATE '2024-01-01', DATE '2024-03-04', INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT DISTINCT department FROM sales)
), sums AS (
    SELECT department, day AS oper_day,
        sum(if(s.oper_day = day, s.revenue, 0))::DECIMAL(18, 2) AS revenue,
        sum(if(s.oper_day BETWEEN day - 6 AND day, s.revenue, 0))::DECIMAL(18, 2) AS revenue_7d,
        sum(if(s.oper_day BETWEEN date_trunc('month', day) AND day, s.revenue, 0))::DECIMAL(18, 2)
            AS revenue_mtd,
        sum(if(s.oper_day = day - 7, s.revenue, 0)) AS week_ago
    FROM calendar
    JOIN sales s USING (department)
    GROUP BY department, day
)
SELECT * EXCLUDE (week_ago),
    CASE WHEN week_ago > 0 THEN revenue::DOUBLE / week_ago - 1 END AS week_change
FROM sums
