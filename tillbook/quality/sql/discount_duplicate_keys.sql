SELECT response_id, department, oper_day, discount_type, count(*) AS row_count,
    min(position) AS first_position, max(position) AS last_position
FROM ${landed_sales_rows}
WHERE report = 'discount' AND department <> '' AND oper_day IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
