WITH loads AS (
    SELECT department, open_date, hour, count(DISTINCT order_id) AS orders
    FROM ${live_lines}
    GROUP BY ALL
), delivered AS (
    SELECT department, open_date, hour(open_time) AS hour,
        delivery_actual_time > delivery_expected_time AS late,
        epoch(delivery_cooking_finish_time - open_time) AS cooking
    FROM ${courier_deliveries}
)
SELECT department, coalesce(orders, 0) AS hour_load, count(*) AS delivery_count,
    avg(late::INT) AS late_share, avg(cooking) FILTER (cooking >= 0) AS mean_cooking_seconds
FROM delivered
LEFT JOIN loads USING (department, open_date, hour)
WHERE department IS NOT NULL AND open_date IS NOT NULL AND hour IS NOT NULL AND late IS NOT NULL
GROUP BY ALL
