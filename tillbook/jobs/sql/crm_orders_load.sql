SELECT * EXCLUDE (line_id) FROM ${crm_report}
QUALIFY line_id = max(line_id) OVER (PARTITION BY close_time, department, order_num, pay_types_combo)
