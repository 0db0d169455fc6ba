WITH marked AS (
    SELECT *, line_id
        = max(line_id) OVER (PARTITION BY close_time, department, order_num, pay_types_combo) AS kept
    FROM ${crm_report}
)
SELECT close_time, department, order_num, pay_types_combo, count(*) AS report_rows,
    coalesce(sum(dish_sum_int) FILTER (kept), 0)::DECIMAL(18, 2) AS kept_revenue,
    coalesce(sum(dish_sum_int) FILTER (NOT kept), 0)::DECIMAL(18, 2) AS lost_revenue
FROM marked
GROUP BY ALL
HAVING count(*) > 1
