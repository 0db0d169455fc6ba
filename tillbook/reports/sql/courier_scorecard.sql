WITH rides AS (
    SELECT *, epoch(delivery_actual_time - delivery_send_time) AS ride,
        avg(ride) OVER (PARTITION BY department, delivery_region) AS norm
    FROM ${courier_deliveries}
    WHERE delivery_actual_time > delivery_send_time
)
SELECT department, delivery_courier, count(*) AS delivery_count,
    count(DISTINCT open_date) AS days_worked,
    count(*) FILTER (delivery_actual_time > delivery_expected_time) AS late_count,
    avg(ride) AS mean_ride_seconds, sum(ride) / sum(norm) AS ride_index
FROM rides
GROUP BY ALL
