SELECT department, delivery_cooking_finish_time, delivery_number,
    count(DISTINCT order_id) AS order_count,
    last(order_id ORDER BY revision, order_id) AS kept_order_id
FROM ${timeline_revisions}
GROUP BY ALL
HAVING order_count > 1
