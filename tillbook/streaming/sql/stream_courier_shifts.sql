WITH departures AS (
    SELECT DISTINCT order_id, department, delivery_courier, delivery_send_time AS sent
    FROM deliveries
    WHERE delivery_send_time IS NOT NULL AND delivery_courier <> 'Самовывоз'
), breaks AS (
    SELECT *, sent > INTERVAL 2 HOURS
        + lag(sent) OVER (PARTITION BY department, delivery_courier ORDER BY sent) AS after_break
    FROM departures
), numbered AS (
    SELECT *, count(*) FILTER (after_break)
        OVER (PARTITION BY department, delivery_courier ORDER BY sent) AS shift
    FROM breaks
)
SELECT department, delivery_courier, min(sent) AS shift_start, max(sent) AS shift_end,
    count(*) AS departure_count
FROM numbered
GROUP BY department, delivery_courier, shift
