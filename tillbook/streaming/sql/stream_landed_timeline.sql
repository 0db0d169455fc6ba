SELECT * EXCLUDE (response_id, position, updated_at), response_id
FROM ${landed_timeline_rows}
QUALIFY row_number() OVER (
    PARTITION BY department, delivery_cooking_finish_time, delivery_number
    ORDER BY response_id DESC, position DESC
) = 1
