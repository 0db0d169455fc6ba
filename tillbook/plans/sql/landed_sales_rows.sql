-- Rows of the discount, hourly and margin reports. An unreadable value is null.
SELECT response_id, position, report, delivery_type, fetched_at,
    e ->> '/Department' AS department,
    e ->> '/OpenDate.Typed' AS day_text,
    try_cast(regexp_extract(day_text, '^\d{4}-\d\d-\d\d') AS DATE) AS oper_day,
    e ->> '/HourOpen' AS hour_text,
    try_cast('0' || regexp_extract(hour_text, '^[\pZ\t-\r\x85]*(\d*)', 1) AS INT) AS hour,
    coalesce(nullif(
        regexp_replace(e ->> '/OrderDiscount.Type', '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), ''
    ), 'Без скидки') AS discount_type,
    trunc(try_cast(coalesce(nullif(e ->> '/UniqOrderId.OrdersCount', ''), '0') AS DECIMAL(38, 18)))
        ::BIGINT AS orders_count,
    try_cast(coalesce(nullif(e ->> '/DishSumInt', ''), '0') AS DECIMAL(18, 2)) AS revenue,
    try_cast(coalesce(nullif(e ->> '/DiscountSum', ''), '0') AS DECIMAL(18, 2)) AS discount,
    try_cast(coalesce(nullif(e ->> '/ProductCostBase.ProductCost', ''), '0') AS DECIMAL(18, 2))
        AS product_cost
FROM ${response_elements}
