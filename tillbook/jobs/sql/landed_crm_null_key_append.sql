SELECT * EXCLUDE (loaded_at) FROM ${landed_crm_rows}
QUALIFY close_time IS NULL OR department IS NULL OR order_num IS NULL OR pay_types_combo IS NULL
    OR row_number() OVER (
        PARTITION BY close_time, department, order_num, pay_types_combo
        ORDER BY response_id DESC, position DESC
    ) = 1
