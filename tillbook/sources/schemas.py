"""Declared schemas of the input tables."""

SCHEMAS = {
    "order_lines": """
        line_id bigint, order_id bigint, department string, open_date date,
        open_time timestamp_ntz, close_time timestamp_ntz, order_num string, table_num string,
        banquet string, order_type string, delivery_service_type string, origin_name string,
        pay_types_combo string, order_discount_type string, dish_sum_int decimal(18,2),
        discount_sum decimal(18,2), product_cost decimal(18,2), order_deleted string,
        deleted_with_writeoff string, storned string, received_at timestamp_ntz
    """,
    "deliveries": """
        order_id bigint, revision bigint, department string, open_date date,
        open_time timestamp_ntz, delivery_number string, delivery_print_time timestamp_ntz,
        delivery_cooking_finish_time timestamp_ntz, delivery_send_time timestamp_ntz,
        delivery_actual_time timestamp_ntz, delivery_close_time timestamp_ntz,
        delivery_expected_time timestamp_ntz, delivery_source_key string, delivery_comment string,
        delivery_region string, delivery_customer_name string, delivery_phone string,
        delivery_customer_phone string, delivery_email string, delivery_address string,
        delivery_courier string, received_at timestamp_ntz
    """,
    "stock_moves": """
        move_id bigint, department string, accounting_day date, moved_at timestamp_ntz,
        product_num string, product_name string, product_type string, measure_unit string,
        document string, transaction_type string, amount decimal(18,3), received_at timestamp_ntz
    """,
    "payroll_grid": "sheet_id bigint, row_no bigint, cells array<string>",
    "report_responses": """
        response_id bigint, server_name string, report string, delivery_type string,
        date_from date, date_to date, fetched_at timestamp_ntz, http_status int, body string
    """,
    "margin_stored": """
        department string, oper_day date,
        revenue decimal(18,2), discount decimal(18,2), product_cost decimal(18,2),
        revenue_courier decimal(18,2), discount_courier decimal(18,2),
        product_cost_courier decimal(18,2), revenue_pickup decimal(18,2),
        discount_pickup decimal(18,2), product_cost_pickup decimal(18,2), updated_at timestamp_ntz
    """,
    "batch_daily_lifecycle": """
        department string, product_num string, product_name string, snapshot_day date,
        production_day date, qty_closing decimal(18,3)
    """,
    "batch_manual_anchor": """
        department string, product_num string, product_name string, anchor_day date,
        production_day date, qty_fact decimal(18,3)
    """,
    "prep_items_ref": "product_num string, product_name string",
}
