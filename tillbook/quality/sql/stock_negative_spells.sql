WITH moves AS (
    SELECT * FROM ${distinct_moves} WHERE department IS NOT NULL AND product_num IS NOT NULL
), days AS (
    SELECT unnest(generate_series(min(accounting_day), max(accounting_day), INTERVAL 1 DAY))::DATE
        AS day
    FROM stock_moves
), short_days AS (
    SELECT department, product_num, day, sum(amount)::DECIMAL(18, 3) AS qty,
        day - (row_number() OVER (PARTITION BY department, product_num ORDER BY day))::INT AS spell
    FROM moves
    JOIN days ON accounting_day <= day
    GROUP BY department, product_num, day
    HAVING qty < 0
)
SELECT department, product_num, min(day) AS first_day, max(day) AS last_day, min(qty) AS lowest_qty
FROM short_days
GROUP BY department, product_num, spell
