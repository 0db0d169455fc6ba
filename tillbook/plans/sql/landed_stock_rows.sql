SELECT response_id, position, server_name, date_from, date_to, fetched_at,
    e ->> '/Department' AS department,
    e ->> '/DateTime.DateTyped' AS day_text,
    try_cast(regexp_extract(day_text, '^\d{4}-\d\d-\d\d') AS DATE) AS oper_day,
    e ->> '/Product.Num' AS product_num,
    e ->> '/Product.Name' AS product_name,
    e ->> '/Product.Type' AS product_type,
    e ->> '/Product.MeasureUnit' AS measure_unit,
    e ->> '/Document' AS document,
    e ->> '/TransactionType' AS transaction_type,
    try_cast(coalesce(nullif(e ->> '/Amount.StoreInOutTyped', ''), '0') AS DECIMAL(18, 3)) AS amount
FROM ${response_elements}
WHERE report = 'stock'
