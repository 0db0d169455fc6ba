WITH rides AS (
    SELECT *, coalesce(delivery_send_time > max(delivery_actual_time) OVER (
        PARTITION BY department, delivery_courier ORDER BY delivery_send_time, order_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true) AS opens
    FROM ${courier_deliveries}
    WHERE delivery_actual_time >= delivery_send_time
), numbered AS (
    SELECT *, sum(opens::INT) OVER (
        PARTITION BY department, delivery_courier ORDER BY delivery_send_time, order_id
    ) AS trip
    FROM rides
)
SELECT department, delivery_courier,
    min(delivery_send_time) AS trip_start, max(delivery_actual_time) AS trip_end,
    count(*) AS order_count, min(order_id) AS first_order_id,
    epoch(trip_start - lag(trip_end) OVER (PARTITION BY department, delivery_courier ORDER BY trip))
        AS idle_seconds
FROM numbered
GROUP BY department, delivery_courier, trip
