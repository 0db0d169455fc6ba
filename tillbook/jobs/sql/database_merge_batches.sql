WITH margin_keys AS (
    SELECT DISTINCT department, oper_day, unnest(['ALL', delivery_service_type]) AS kind
    FROM ${site_day_lines} WHERE oper_day >= '2024-01-01' AND oper_day < '2024-03-04'
), stock_keys AS (
    SELECT DISTINCT department, product_num, document, transaction_type, key_day
    FROM ${keyed_moves}
    WHERE accounting_day >= '2024-01-01' AND accounting_day < '2024-03-04' AND (
        product_num IN (SELECT product_num FROM prep_items_ref)
        OR NOT EXISTS (SELECT 1 FROM prep_items_ref)
    )
), staged AS (
    SELECT 'margin_' || lower(kind) AS batch, revenue IS NOT NULL AS stored
    FROM margin_keys LEFT JOIN margin_stored USING (department, oper_day)
    WHERE kind IN ('ALL', 'COURIER', 'PICKUP')
    UNION ALL
    SELECT if(document IS NULL, 'stock_day', 'stock_document'), EXISTS (
        SELECT 1 FROM stock_tx_stored s
        WHERE k.department IS NOT DISTINCT FROM s.department
            AND k.product_num IS NOT DISTINCT FROM s.product_num
            AND k.document IS NOT DISTINCT FROM s.document
            AND k.transaction_type IS NOT DISTINCT FROM s.transaction_type
            AND k.key_day IS NOT DISTINCT FROM if(s.document IS NULL, s.oper_day, NULL)
    )
    FROM stock_keys k
    UNION ALL
    SELECT unnest(['timeline', 'timeline_crm']), false FROM ${delivery_timeline_load}
), timeline AS (
    SELECT [
        'delivery_print_time', 'delivery_send_time', 'delivery_actual_time', 'delivery_close_time',
        'delivery_expected_time', 'delivery_source_key', 'delivery_comment',
        'delivery_customer_name', 'delivery_phone', 'delivery_address', 'delivery_courier'
    ] AS latest
), batches (batch, overwritten) AS (
    VALUES
        ('margin_all', ['revenue', 'discount', 'product_cost']),
        ('margin_courier', ['revenue_courier', 'discount_courier', 'product_cost_courier']),
        ('margin_pickup', ['revenue_pickup', 'discount_pickup', 'product_cost_pickup']),
        ('stock_day', ['product_name', 'product_type', 'measure_unit', 'store_in_out']),
        ('stock_document',
            ['product_name', 'product_type', 'measure_unit', 'store_in_out', 'oper_day']),
        ('timeline', (FROM timeline)),
        ('timeline_crm', (FROM timeline) || ['open_time', 'open_date', 'delivery_region'])
)
SELECT batch, count(*) FILTER (stored) AS keys_stored, count(*) FILTER (NOT stored) AS keys_new,
    array_to_string(list_sort(overwritten || ['updated_at']), ',') AS update_columns
FROM batches LEFT JOIN staged USING (batch)
GROUP BY batch, overwritten
