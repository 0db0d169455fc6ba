WITH days AS (
    SELECT unnest(generate_series(DATE '2024-01-01', DATE '2024-03-03', INTERVAL 1 DAY))::DATE
        AS snapshot_day
)
SELECT department, product_num, snapshot_day,
    sum(if(accounting_day = snapshot_day AND amount > 0, amount, 0))::DECIMAL(18, 3) AS qty_in,
    sum(if(accounting_day = snapshot_day AND amount < 0, -amount, 0))::DECIMAL(18, 3) AS qty_out,
    sum(coalesce(amount, 0))::DECIMAL(18, 3) AS qty_closing
FROM ${distinct_moves}
JOIN days ON accounting_day <= snapshot_day
WHERE department IS NOT NULL AND product_num IS NOT NULL
GROUP BY ALL
