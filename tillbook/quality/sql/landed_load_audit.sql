WITH all_rows AS (
    SELECT response_id, count(*) AS rows_read,
        count(*) FILTER (department IS NULL OR day_text IS NULL OR hour_text IS NULL) AS rows_dropped
    FROM ${landed_sales_rows}
    GROUP BY ALL
), fates AS (
    SELECT response_id, CASE
        WHEN position < max(position) OVER (PARTITION BY department, oper_day, hour, response_id)
            THEN 'overwritten'
        WHEN response_id = min(response_id) OVER (PARTITION BY department, oper_day, hour)
            THEN 'inserted'
        ELSE 'updated'
    END AS fate
    FROM ${landed_hourly_rows}
)
SELECT response_id,
    verdict = 'no_data' OR verdict = 'ok' AND a.rows_read = a.rows_dropped + count(fate) AS accepted,
    if(accepted, coalesce(a.rows_read, 0), 0) AS rows_read,
    if(accepted, coalesce(a.rows_dropped, 0), 0) AS rows_dropped,
    count(*) FILTER (fate = 'overwritten') AS rows_overwritten,
    count(*) FILTER (fate = 'inserted') AS keys_inserted,
    count(*) FILTER (fate = 'updated') AS keys_updated
FROM ${parsed_responses}
LEFT JOIN all_rows a USING (response_id)
LEFT JOIN fates USING (response_id)
WHERE report = 'hourly'
GROUP BY response_id, verdict, a.rows_read, a.rows_dropped
