WITH missed AS (
    SELECT coalesce(max(oper_day) + 1, DATE '2024-01-01') AS first_day, DATE '2024-03-03' AS last_day,
        coalesce(list(DISTINCT department) FILTER (department IS NOT NULL), []) AS sites
    FROM margin_stored
), lines AS (
    SELECT *, sites = [] OR list_contains(sites, department) AS listed,
        order_type IN ('Delivery by courier', 'Доставка самовывоз') AS taken_away
    FROM ${live_lines}, missed WHERE oper_day BETWEEN first_day AND last_day
), moves AS (
    SELECT *, accounting_day BETWEEN first_day AND last_day
        OR max(received_at) OVER same_key >= '2024-02-26' AS counts
    FROM ${keyed_moves}, missed
    WHERE (sites = [] OR list_contains(sites, department)) AND (
        product_num IN (SELECT product_num FROM prep_items_ref)
        OR NOT EXISTS (SELECT 1 FROM prep_items_ref)
    )
    WINDOW same_key AS (PARTITION BY department, product_num, document, transaction_type, key_day)
), stock AS (
    SELECT department, (department, product_num, document, transaction_type, key_day) AS key,
        sum(coalesce(amount, 0))::DECIMAL(18, 3) AS figure, 1 AS newness
    FROM moves WHERE counts GROUP BY ALL
    UNION ALL
    SELECT department,
        (department, product_num, document, transaction_type, if(document IS NULL, oper_day, NULL)),
        store_in_out, 0
    FROM stock_tx_stored
), margin AS (
    SELECT department, oper_day, sum(coalesce(dish_sum_int, 0))::DECIMAL(18, 3) AS figure, 1 AS newness
    FROM lines WHERE listed AND department <> '' GROUP BY ALL
    UNION ALL
    SELECT department, oper_day, revenue, 0 FROM margin_stored
), table_rows AS (
    SELECT 'payroll_daily_load' AS job, department, NULL AS figure FROM ${payroll_daily_load}
    UNION ALL
    SELECT 'crm_orders_load', department, arg_max(figure, line_id)
    FROM (
        SELECT l.close_time, l.department, order_num, pay_types_combo,
            sum(coalesce(dish_sum_int, 0))::DECIMAL(18, 3) AS figure, max(line_id) AS line_id
        FROM lines l LEFT JOIN ${current_deliveries} d USING (order_id)
        WHERE listed
        GROUP BY l.close_time, l.department, order_num, pay_types_combo, banquet, table_num,
            delivery_service_type, order_discount_type, origin_name, delivery_close_time,
            delivery_customer_name, delivery_phone, delivery_customer_phone, delivery_email
    )
    GROUP BY close_time, department, order_num, pay_types_combo
    UNION ALL
    SELECT 'discount_types_daily_load', department, sum(coalesce(dish_sum_int, 0))::DECIMAL(18, 3)
    FROM lines WHERE taken_away AND department <> '' GROUP BY department, oper_day, discount_type
    UNION ALL
    SELECT 'hourly_orders_load', department, sum(coalesce(dish_sum_int, 0))::DECIMAL(18, 3)
    FROM lines WHERE listed AND taken_away AND department IS NOT NULL AND hour IS NOT NULL
    GROUP BY department, oper_day, hour
    UNION ALL
    SELECT 'margin_daily_load', department, figure FROM margin
    QUALIFY newness = max(newness) OVER (PARTITION BY department, oper_day)
    UNION ALL
    SELECT 'stock_transactions_load', department, figure FROM stock
    QUALIFY newness = max(newness) OVER (PARTITION BY key)
    UNION ALL
    SELECT unnest(['delivery_timeline_load', 'delivery_timeline_backfill']), department, NULL
    FROM deliveries, missed
    WHERE open_date BETWEEN first_day AND last_day
        AND (sites = [] OR list_contains(sites, department))
        AND delivery_cooking_finish_time IS NOT NULL AND delivery_courier <> 'Самовывоз'
        AND order_id IN (SELECT order_id FROM ${live_lines})
    GROUP BY department, delivery_cooking_finish_time, delivery_number
)
SELECT job, department, count(*) AS table_rows, sum(figure)::DECIMAL(18, 3) AS total
FROM table_rows
GROUP BY ALL
