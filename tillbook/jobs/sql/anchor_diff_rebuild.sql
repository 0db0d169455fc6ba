WITH plan AS (
    SELECT * RENAME (snapshot_day AS anchor_day) FROM batch_daily_lifecycle l
    WHERE EXISTS (
        SELECT 1 FROM batch_manual_anchor a
        WHERE a.department = l.department AND a.product_num = l.product_num
            AND a.anchor_day = l.snapshot_day
    )
), paired AS (
    SELECT department, product_num, coalesce(a.product_name, plan.product_name) AS product_name,
        anchor_day, production_day,
        coalesce(qty_closing, 0) AS plan_qty, coalesce(qty_fact, 0) AS fact_qty
    FROM batch_manual_anchor a
    FULL JOIN plan USING (department, product_num, anchor_day, production_day)
)
SELECT paired.* REPLACE (coalesce(paired.product_name, listed.product_name) AS product_name),
    (fact_qty - plan_qty)::DECIMAL(18, 3) AS diff_qty
FROM paired
LEFT JOIN prep_items_ref listed
    ON ltrim(trim(listed.product_num, ' '), '0') = ltrim(trim(paired.product_num, ' '), '0')
WHERE NOT (plan_qty = 0 AND fact_qty = 0)
