SELECT department, oper_day, hour, orders_count, revenue, discount,
    CASE WHEN count(*) OVER same_key > 1 THEN fetched_at END AS updated_at
FROM ${landed_hourly_rows}
WINDOW same_key AS (PARTITION BY department, oper_day, hour)
QUALIFY row_number() OVER (same_key ORDER BY response_id DESC, position DESC) = 1
