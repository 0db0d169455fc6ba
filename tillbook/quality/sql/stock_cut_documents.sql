WITH moves AS (
    SELECT *, accounting_day = max(accounting_day)
        OVER (PARTITION BY department, product_num, document, transaction_type) AS kept
    FROM ${distinct_moves}
    WHERE accounting_day IS NOT NULL AND document <> ''
)
SELECT department, product_num, document, transaction_type,
    min(accounting_day) AS first_day, max(accounting_day) AS last_day,
    count(DISTINCT accounting_day) AS day_count,
    coalesce(sum(amount), 0)::DECIMAL(18, 3) AS full_turnover,
    coalesce(sum(amount) FILTER (kept), 0)::DECIMAL(18, 3) AS kept_turnover,
    coalesce(sum(amount) FILTER (NOT kept), 0)::DECIMAL(18, 3) AS lost_turnover
FROM moves
GROUP BY ALL
HAVING day_count > 1
