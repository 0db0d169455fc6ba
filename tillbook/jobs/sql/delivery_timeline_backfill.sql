SELECT * EXCLUDE (order_id, revision), ((open_date - DATE '2024-01-01') // 7 + 1)::INT AS chunk_no
FROM ${timeline_revisions}
QUALIFY row_number() OVER (
    PARTITION BY department, delivery_cooking_finish_time, delivery_number
    ORDER BY chunk_no DESC, revision DESC, order_id DESC
) = 1
