WITH written AS (
    SELECT 'payroll_daily_load' AS job, NULL AS first_day, NULL AS last_day, count(*) AS rows_written
    FROM ${payroll_daily_load}
    UNION ALL
    SELECT 'crm_orders_load', '2024-03-03', '2024-03-04',
        count(DISTINCT (close_time, department, order_num, pay_types_combo))
    FROM ${live_lines} WHERE oper_day IN ('2024-03-03', '2024-03-04')
    UNION ALL
    SELECT 'discount_types_daily_load', '2024-03-03', '2024-03-03',
        count(DISTINCT (department, discount_type))
    FROM ${courier_or_pickup_lines} WHERE oper_day = '2024-03-03' AND department <> ''
    UNION ALL
    SELECT 'hourly_orders_load', '2024-03-03', '2024-03-03', count(*)
    FROM ${hourly_orders_load} WHERE oper_day = '2024-03-03'
    UNION ALL
    SELECT 'margin_daily_load', '2024-03-03', '2024-03-03', count(*)
    FROM ${site_day_sales} WHERE oper_day = '2024-03-03'
    UNION ALL
    SELECT 'stock_transactions_load', '2024-02-26', '2024-03-03',
        count(DISTINCT (department, product_num, document, transaction_type, key_day))
    FROM ${keyed_moves}
    WHERE accounting_day BETWEEN '2024-02-26' AND '2024-03-03' AND (
        product_num IN (SELECT product_num FROM prep_items_ref)
        OR NOT EXISTS (SELECT 1 FROM prep_items_ref)
    )
    UNION ALL
    SELECT unnest(['delivery_timeline_load', 'delivery_timeline_backfill']),
        '2024-03-03', '2024-03-03',
        count(DISTINCT (department, delivery_cooking_finish_time, delivery_number))
    FROM ${timeline_revisions} WHERE open_date = '2024-03-03'
)
SELECT job, first_day::DATE AS first_day, last_day::DATE AS last_day, rows_written FROM written
