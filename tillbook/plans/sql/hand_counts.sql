SELECT department, product_num, anchor_day, sum(coalesce(qty_fact, 0))::DECIMAL(18, 3) AS qty
FROM (SELECT DISTINCT * FROM batch_manual_anchor)
WHERE department IS NOT NULL AND product_num IS NOT NULL AND anchor_day IS NOT NULL
GROUP BY ALL
