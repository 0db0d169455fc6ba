WITH milestones AS (
    SELECT order_id, department, unnest(range(6)) AS place,
        unnest(['open', 'print', 'cooking_finish', 'send', 'actual', 'close']) AS milestone,
        unnest([
            open_time, delivery_print_time, delivery_cooking_finish_time, delivery_send_time,
            delivery_actual_time, delivery_close_time
        ]) AS moment
    FROM ${current_deliveries}
)
SELECT order_id, milestone, lag(milestone) OVER due AS previous_milestone, department,
    epoch(lag(moment) OVER due - moment) AS seconds_early
FROM milestones
WHERE moment IS NOT NULL
WINDOW due AS (PARTITION BY order_id ORDER BY place)
QUALIFY seconds_early > 0
