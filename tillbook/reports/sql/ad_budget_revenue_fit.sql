WITH points AS (
    SELECT department, reklama_budget AS x, revenue AS y
    FROM ${site_day_sales}
    JOIN ${payroll_money} USING (department, oper_day)
)
SELECT department, count(*) AS day_count,
    CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS slope,
    CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS intercept,
    CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(y, x) END AS correlation
FROM points
GROUP BY department
