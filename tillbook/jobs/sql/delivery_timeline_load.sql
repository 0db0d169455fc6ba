SELECT * EXCLUDE (order_id, revision) REPLACE (
    first_value(open_time) OVER applied AS open_time,
    first_value(open_date) OVER applied AS open_date,
    first_value(delivery_region) OVER applied AS delivery_region
)
FROM ${timeline_revisions}
WINDOW same_key AS (PARTITION BY department, delivery_cooking_finish_time, delivery_number),
    applied AS (same_key ORDER BY revision, order_id)
QUALIFY row_number() OVER (same_key ORDER BY revision DESC, order_id DESC) = 1
