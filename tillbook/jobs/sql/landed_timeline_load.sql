SELECT * EXCLUDE (response_id, position) REPLACE (
    first_value(open_time) OVER arrived AS open_time,
    first_value(open_date) OVER arrived AS open_date,
    first_value(delivery_region) OVER arrived AS delivery_region
)
FROM ${landed_timeline_rows}
WINDOW same_key AS (PARTITION BY department, delivery_cooking_finish_time, delivery_number),
    arrived AS (same_key ORDER BY response_id, position)
QUALIFY row_number() OVER (same_key ORDER BY response_id DESC, position DESC) = 1
