WITH typed AS (
    SELECT response_id, position, e,
        try_cast(e ->> '/Delivery.CookingFinishTime' AS TIMESTAMP) AS delivery_cooking_finish_time,
        try_cast(e ->> '/OpenTime' AS TIMESTAMP) AS open_time,
        try_cast(e ->> '/Delivery.PrintTime' AS TIMESTAMP) AS delivery_print_time,
        try_cast(e ->> '/Delivery.SendTime' AS TIMESTAMP) AS delivery_send_time,
        try_cast(e ->> '/Delivery.ActualTime' AS TIMESTAMP) AS delivery_actual_time,
        try_cast(e ->> '/Delivery.CloseTime' AS TIMESTAMP) AS delivery_close_time,
        try_cast(e ->> '/Delivery.ExpectedTime' AS TIMESTAMP) AS delivery_expected_time,
        try_cast(regexp_extract(e ->> '/OpenDate.Typed', '^\d{4}-\d\d-\d\d') AS DATE) AS open_date,
        e ->> '/Delivery.SourceKey' AS delivery_source_key,
        e ->> '/Delivery.DeliveryComment' AS delivery_comment,
        e ->> '/Department' AS department,
        e ->> '/Delivery.Region' AS delivery_region,
        e ->> '/Delivery.Number' AS delivery_number,
        e ->> '/Delivery.CustomerName' AS delivery_customer_name,
        e ->> '/Delivery.Phone' AS delivery_phone,
        e ->> '/Delivery.Address' AS delivery_address,
        e ->> '/Delivery.Courier' AS delivery_courier,
        fetched_at AS updated_at
    FROM ${response_elements}
    WHERE report = 'timeline'
)
SELECT * EXCLUDE (e) FROM typed
WHERE response_id NOT IN (
    SELECT response_id FROM typed
    WHERE delivery_cooking_finish_time IS NULL AND (e ->> '/Delivery.CookingFinishTime') IS NOT NULL
        OR open_time IS NULL AND (e ->> '/OpenTime') IS NOT NULL
        OR delivery_print_time IS NULL AND (e ->> '/Delivery.PrintTime') IS NOT NULL
        OR delivery_send_time IS NULL AND (e ->> '/Delivery.SendTime') IS NOT NULL
        OR delivery_actual_time IS NULL AND (e ->> '/Delivery.ActualTime') IS NOT NULL
        OR delivery_close_time IS NULL AND (e ->> '/Delivery.CloseTime') IS NOT NULL
        OR delivery_expected_time IS NULL AND (e ->> '/Delivery.ExpectedTime') IS NOT NULL
        OR open_date IS NULL AND (e ->> '/OpenDate.Typed') IS NOT NULL
        OR NOT list_has_all(coalesce(json_keys(e), []), [
            'Delivery.CookingFinishTime', 'OpenTime', 'Delivery.PrintTime', 'Delivery.SendTime',
            'Delivery.ActualTime', 'Delivery.CloseTime', 'Delivery.ExpectedTime', 'OpenDate.Typed',
            'Delivery.SourceKey', 'Delivery.DeliveryComment', 'Department', 'Delivery.Region',
            'Delivery.Number', 'Delivery.CustomerName', 'Delivery.Phone', 'Delivery.Address',
            'Delivery.Courier'
        ])
)
