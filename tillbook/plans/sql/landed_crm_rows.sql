WITH typed AS (
    SELECT response_id, position, e,
        e ->> '/Banquet' AS banquet,
        try_cast(e ->> '/CloseTime' AS TIMESTAMP) AS close_time,
        try_cast(e ->> '/Delivery.CloseTime' AS TIMESTAMP) AS delivery_close_time,
        e ->> '/Delivery.CustomerName' AS delivery_customer_name,
        e ->> '/Delivery.Phone' AS delivery_phone,
        e ->> '/Delivery.CustomerPhone' AS delivery_customer_phone,
        e ->> '/Delivery.Email' AS delivery_email,
        e ->> '/Delivery.ServiceType' AS delivery_service_type,
        e ->> '/Department' AS department,
        e ->> '/OrderNum' AS order_num,
        e ->> '/TableNum' AS table_num,
        e ->> '/OrderDiscount.Type' AS order_discount_type,
        e ->> '/PayTypes.Combo' AS pay_types_combo,
        e ->> '/OriginName' AS origin_name,
        try_cast(e ->> '/DishSumInt' AS DECIMAL(18, 2)) AS dish_sum_int,
        try_cast(e ->> '/DiscountSum' AS DECIMAL(18, 2)) AS discount_sum,
        try_cast(e ->> '/ProductCostBase.ProductCost' AS DECIMAL(18, 2)) AS product_cost,
        fetched_at AS loaded_at
    FROM ${response_elements}
    WHERE report = 'crm'
)
SELECT * EXCLUDE (e) FROM typed
WHERE response_id NOT IN (
    SELECT response_id FROM typed
    WHERE close_time IS NULL AND (e ->> '/CloseTime') IS NOT NULL
        OR delivery_close_time IS NULL AND (e ->> '/Delivery.CloseTime') IS NOT NULL
        OR dish_sum_int IS NULL AND (e ->> '/DishSumInt') IS NOT NULL
        OR discount_sum IS NULL AND (e ->> '/DiscountSum') IS NOT NULL
        OR product_cost IS NULL AND (e ->> '/ProductCostBase.ProductCost') IS NOT NULL
)
