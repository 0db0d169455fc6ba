WITH batches AS (
    SELECT *, CASE WHEN production_day <= snapshot_day THEN snapshot_day - production_day END AS age
    FROM (SELECT DISTINCT * FROM batch_daily_lifecycle)
    WHERE qty_closing > 0
        AND department IS NOT NULL AND product_num IS NOT NULL AND snapshot_day IS NOT NULL
)
SELECT department, product_num, snapshot_day, sum(qty_closing)::DECIMAL(18, 3) AS qty_on_hand,
    sum(if(age IS NULL, qty_closing, 0))::DECIMAL(18, 3) AS qty_undated,
    count(DISTINCT age) AS batch_count, max(age)::INT AS oldest_age_days,
    sum(age * qty_closing::DOUBLE) / sum(qty_closing) FILTER (age IS NOT NULL) AS mean_age_days
FROM batches
GROUP BY ALL
