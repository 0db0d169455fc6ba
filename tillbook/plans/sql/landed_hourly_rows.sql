SELECT * FROM ${landed_sales_rows}
WHERE report = 'hourly' AND department IS NOT NULL AND day_text IS NOT NULL AND hour_text IS NOT NULL
QUALIFY NOT bool_or(
    oper_day IS NULL OR hour IS NULL OR orders_count IS NULL OR revenue IS NULL OR discount IS NULL
) OVER (PARTITION BY response_id)
