WITH delays AS (
    SELECT *, epoch(delivery_actual_time - delivery_expected_time) AS delay
    FROM ${courier_deliveries}
    WHERE order_id IN (SELECT order_id FROM ${live_lines})
)
SELECT department, open_date, delivery_region, count(*) AS delivery_count,
    count(*) FILTER (delay > 0) AS late_count, avg((delay <= 0)::INT) AS on_time_share,
    avg(delay) FILTER (delay > 0) AS mean_late_seconds
FROM delays
WHERE delay IS NOT NULL
GROUP BY ALL
