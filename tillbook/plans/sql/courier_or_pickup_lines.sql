SELECT * FROM ${live_lines} WHERE order_type IN ('Delivery by courier', 'Доставка самовывоз')
