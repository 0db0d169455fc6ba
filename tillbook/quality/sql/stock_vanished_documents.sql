WITH landed AS (SELECT * FROM ${landed_stock_rows}),
pulls AS (SELECT DISTINCT server_name, response_id, date_from, date_to FROM landed),
last_seen AS (
    SELECT server_name, department, product_num, document, transaction_type,
        max(oper_day) AS oper_day, response_id AS last_response_id
    FROM landed
    WHERE document <> ''
    GROUP BY server_name, department, product_num, document, transaction_type, response_id
    QUALIFY response_id = max(response_id)
        OVER (PARTITION BY server_name, department, product_num, document, transaction_type)
)
SELECT s.*, min(p.response_id) AS missing_response_id
FROM last_seen s
JOIN pulls p ON p.server_name = s.server_name AND p.response_id > s.last_response_id
    AND p.date_from <= s.oper_day AND s.oper_day < p.date_to
GROUP BY ALL
