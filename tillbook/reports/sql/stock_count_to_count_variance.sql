WITH pairs AS (
    SELECT department, product_num, anchor_day, lag(anchor_day) OVER counts AS previous_day,
        lag(qty) OVER counts AS previous_qty, qty
    FROM ${hand_counts}
    WINDOW counts AS (PARTITION BY department, product_num ORDER BY anchor_day)
)
SELECT p.department, p.product_num, anchor_day, previous_day, previous_qty,
    coalesce(sum(amount), 0)::DECIMAL(18, 3) AS moved_qty, qty AS counted_qty,
    (qty - previous_qty - moved_qty)::DECIMAL(18, 3) AS variance_qty
FROM pairs p
LEFT JOIN ${distinct_moves} m ON m.department = p.department AND m.product_num = p.product_num
    AND accounting_day > previous_day AND accounting_day <= anchor_day
WHERE previous_day IS NOT NULL
GROUP BY p.department, p.product_num, anchor_day, previous_day, previous_qty, qty
