SELECT *, right(regexp_replace(delivery_phone, '[^0-9]', '', 'g'), 10) AS customer
FROM ${current_deliveries}
WHERE length(customer) = 10 AND customer <> '0000000000'
