WITH cooked AS (
    SELECT * FROM ${current_deliveries} WHERE delivery_cooking_finish_time > open_time
), levels AS (
    SELECT a.department, a.open_date, a.open_time, a.order_id, count(*) AS level
    FROM cooked a
    JOIN cooked b ON a.department = b.department
        AND b.open_time <= a.open_time AND a.open_time < b.delivery_cooking_finish_time
    GROUP BY ALL
)
SELECT department, open_date, count(*) AS order_count, max(level) AS peak_orders,
    first(open_time ORDER BY level DESC, open_time) AS peak_time
FROM levels
WHERE open_date IS NOT NULL
GROUP BY ALL
