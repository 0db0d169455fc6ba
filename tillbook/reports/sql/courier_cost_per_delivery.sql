WITH days AS (
    SELECT department, open_date AS oper_day, count(*) AS delivery_count,
        count(DISTINCT delivery_courier) AS courier_count
    FROM ${courier_deliveries}
    WHERE department IS NOT NULL AND open_date IS NOT NULL AND delivery_actual_time IS NOT NULL
    GROUP BY ALL
)
SELECT days.*, fot_kur AS courier_pay, fot_kur::DOUBLE / delivery_count AS cost_per_delivery
FROM days
LEFT JOIN ${payroll_money} USING (department, oper_day)
