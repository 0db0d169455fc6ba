WITH names AS (
    SELECT department FROM order_lines
    UNION ALL SELECT department FROM deliveries
    UNION ALL SELECT department FROM stock_moves
    UNION ALL SELECT department FROM batch_manual_anchor
), spellings AS (
    SELECT department, count(*) AS row_count,
        lower(regexp_replace(department, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS site
    FROM names
    GROUP BY department
)
SELECT department,
    first_value(department) OVER (PARTITION BY site ORDER BY row_count DESC, department)
        AS usual_department,
    row_count
FROM spellings
WHERE site <> ''
QUALIFY department <> usual_department
