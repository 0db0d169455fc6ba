SELECT department, product_num, sum(amount)::DECIMAL(18, 3) AS balance,
    sum(if(amount < 0 AND accounting_day >= '2024-02-27', -amount, 0))::DECIMAL(18, 3) AS outflow_7d,
    CASE WHEN outflow_7d > 0 THEN greatest(7 * balance::DOUBLE / outflow_7d, 0) END AS days_of_cover,
    max(accounting_day) FILTER (amount > 0) AS last_inflow_day
FROM ${distinct_moves}
WHERE department IS NOT NULL AND product_num IS NOT NULL AND amount IS NOT NULL
    AND accounting_day <= '2024-03-04'
GROUP BY department, product_num
