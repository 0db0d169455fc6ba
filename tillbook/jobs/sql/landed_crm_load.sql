SELECT * EXCLUDE (response_id, position) FROM ${landed_crm_rows}
QUALIFY row_number() OVER (
    PARTITION BY close_time, department, order_num, pay_types_combo
    ORDER BY response_id DESC, position DESC
) = 1
