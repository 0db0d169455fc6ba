WITH plans AS (
    SELECT department, product_num, snapshot_day AS anchor_day, sum(qty_closing) AS planned
    FROM (SELECT DISTINCT * FROM batch_daily_lifecycle)
    GROUP BY ALL
), products AS (
    SELECT department, product_num, count(*) AS count_days,
        sum(coalesce(planned, 0))::DECIMAL(18, 3) AS plan_qty, sum(qty)::DECIMAL(18, 3) AS fact_qty,
        sum(coalesce(planned, 0) - qty)::DECIMAL(18, 3) AS shortage_qty
    FROM ${hand_counts}
    LEFT JOIN plans USING (department, product_num, anchor_day)
    GROUP BY ALL
)
SELECT department,
    (row_number() OVER (PARTITION BY department ORDER BY shortage_qty DESC, product_num))::INT
        AS position,
    * EXCLUDE (department),
    CASE WHEN plan_qty > 0 THEN shortage_qty::DOUBLE / plan_qty END AS shortage_rate
FROM products
WHERE shortage_qty > 0
QUALIFY position <= 5
