WITH uses AS (
    SELECT product_num, 'move' AS kind FROM stock_moves
    UNION ALL SELECT product_num, 'plan' FROM batch_daily_lifecycle
    UNION ALL SELECT product_num, 'count' FROM batch_manual_anchor
    UNION ALL SELECT product_num, 'ref' FROM prep_items_ref
)
SELECT ltrim(trim(product_num, ' '), '0') AS canonical_num,
    count(DISTINCT product_num) AS spellings,
    count(*) FILTER (kind = 'move') AS move_rows,
    count(*) FILTER (kind = 'plan') AS plan_rows,
    count(*) FILTER (kind = 'count') AS count_rows,
    count(*) FILTER (kind = 'ref') AS ref_rows,
    CASE ref_rows WHEN 0 THEN 'unlisted' WHEN 1 THEN 'ok' ELSE 'ambiguous' END AS status
FROM uses
WHERE product_num IS NOT NULL
GROUP BY canonical_num
