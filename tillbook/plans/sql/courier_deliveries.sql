SELECT * FROM ${current_deliveries} WHERE delivery_courier <> 'Самовывоз'
