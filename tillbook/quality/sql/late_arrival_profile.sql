WITH lags AS (
    SELECT 'order_lines' AS source, received_at::DATE - open_date AS lag
    FROM (SELECT DISTINCT * FROM order_lines)
    UNION ALL
    SELECT 'deliveries', received_at::DATE - open_date FROM (SELECT DISTINCT * FROM deliveries)
    UNION ALL
    SELECT 'stock_moves', received_at::DATE - accounting_day FROM ${distinct_moves}
)
SELECT source, lag::INT AS lag_days, count(*) AS row_count,
    sum(count(*)) OVER (PARTITION BY source ORDER BY lag) / sum(count(*)) OVER (PARTITION BY source)
        AS share_arrived
FROM lags
WHERE lag IS NOT NULL
GROUP BY source, lag
