SELECT department, oper_day,
    coalesce(try_cast(COLUMNS('fot_.*|reklama_budget')::VARCHAR AS DECIMAL(18, 2)), 0)
FROM ${payroll_daily_load}
