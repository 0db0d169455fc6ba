WITH loaded AS (
    SELECT department, delivery_cooking_finish_time, delivery_number, revision, order_id
    FROM ${timeline_revisions}
    QUALIFY row_number() OVER (
        PARTITION BY department, delivery_cooking_finish_time, delivery_number
        ORDER BY revision DESC, order_id DESC
    ) = 1
)
SELECT loaded.*, d.revision AS current_revision
FROM loaded
JOIN ${current_deliveries} d USING (order_id)
WHERE d.revision <> loaded.revision
