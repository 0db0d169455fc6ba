WITH durations AS (
    SELECT department, date_trunc('week', open_date)::DATE AS week_start,
        unnest(['cooking', 'waiting', 'riding', 'total']) AS stage,
        epoch(unnest([
            delivery_cooking_finish_time - open_time,
            delivery_send_time - delivery_cooking_finish_time,
            delivery_actual_time - delivery_send_time,
            delivery_actual_time - open_time
        ])) AS duration
    FROM ${courier_deliveries}
    WHERE open_date IS NOT NULL
)
SELECT department, week_start, stage, count(*) AS delivery_count, avg(duration) AS mean_seconds,
    list(duration ORDER BY duration)[(count(*) + 1) // 2] AS p50_seconds,
    list(duration ORDER BY duration)[(9 * count(*) + 9) // 10] AS p90_seconds
FROM durations
WHERE duration >= 0
GROUP BY ALL
