WITH weeks AS (
    SELECT department, date_trunc('week', oper_day)::DATE AS week_start, count(*) AS day_count,
        sum(revenue - discount)::DECIMAL(18, 2) AS net_revenue,
        sum(fot_povar + fot_kur + fot_ofis + fot_uborsh)::DECIMAL(18, 2) AS labour
    FROM ${site_day_sales}
    JOIN ${payroll_money} USING (department, oper_day)
    GROUP BY ALL
)
SELECT *, CASE WHEN net_revenue > 0 THEN labour::DOUBLE / net_revenue END AS labour_share,
    CASE WHEN net_revenue > 0 THEN (
        SELECT 1 + count(*)::INT FROM weeks other
        WHERE other.week_start = w.week_start AND other.net_revenue > 0
            AND other.labour::DECIMAL(30, 2) * w.net_revenue
                > w.labour::DECIMAL(30, 2) * other.net_revenue
    ) END AS share_rank
FROM weeks w
