WITH placed AS (SELECT * FROM ${customer_orders}),
rated AS (
    SELECT department, delivery_actual_time > delivery_expected_time AS was_late, EXISTS (
        SELECT 1 FROM placed later
        WHERE later.customer = o.customer AND later.order_id <> o.order_id
            AND later.open_time > o.delivery_actual_time
            AND later.open_time <= o.delivery_actual_time + INTERVAL 336 HOURS
    ) AS followed
    FROM placed o
    WHERE delivery_courier <> 'Самовывоз' AND delivery_expected_time IS NOT NULL
        AND delivery_actual_time < '2024-02-20'
)
SELECT department, was_late, count(*) AS delivery_count,
    count(*) FILTER (followed) AS followed_count, avg(followed::INT) AS reorder_share
FROM rated
GROUP BY ALL
