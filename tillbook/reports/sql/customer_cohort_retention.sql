WITH placed AS (
    SELECT customer, open_date,
        date_trunc('week', first_value(open_date) OVER history)::DATE AS cohort_week,
        first_value(delivery_source_key) OVER history AS first_source
    FROM ${customer_orders}
    WHERE open_date IS NOT NULL AND delivery_actual_time IS NOT NULL
    WINDOW history AS (PARTITION BY customer ORDER BY open_date, order_id)
), sized AS (
    SELECT *, count(DISTINCT customer) OVER (PARTITION BY cohort_week, first_source) AS cohort_size
    FROM placed
)
SELECT cohort_week, first_source, ((open_date - cohort_week) // 7)::INT AS weeks_since,
    count(DISTINCT customer) AS active_customers, cohort_size,
    active_customers / cohort_size AS retention
FROM sized
GROUP BY cohort_week, first_source, weeks_since, cohort_size
