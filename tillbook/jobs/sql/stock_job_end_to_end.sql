SELECT 1 AS stage_no, 'stock_transactions_load' AS stage, count(*) AS table_rows,
    coalesce(sum(turnover), 0)::DECIMAL(18, 3) AS total_qty
FROM ${stock_transactions_load}
UNION ALL
SELECT 2, 'stock_balance_refresh', count(*),
    coalesce(sum(qty_closing) FILTER (snapshot_day = '2024-03-03'), 0)::DECIMAL(18, 3)
FROM ${stock_balance_refresh}
UNION ALL
SELECT 3, 'anchor_diff_rebuild', count(*), coalesce(sum(diff_qty), 0)::DECIMAL(18, 3)
FROM ${anchor_diff_rebuild}
