WITH due AS (
    SELECT server_name, report, delivery_type,
        unnest(generate_series(min(date_from), DATE '2024-03-03', INTERVAL 1 DAY))::DATE AS day
    FROM report_responses
    GROUP BY server_name, report, delivery_type
), covered AS (
    SELECT server_name, report, delivery_type, unnest(generate_series(
        date_from, date_to - if(report IN ('crm', 'timeline'), 0, 1), INTERVAL 1 DAY
    ))::DATE
    FROM report_responses
    WHERE http_status = 200
), runs AS (
    SELECT *, day
        - (row_number() OVER (PARTITION BY server_name, report, delivery_type ORDER BY day))::INT AS run
    FROM (SELECT * FROM due EXCEPT SELECT * FROM covered)
), pieces AS (
    SELECT *,
        (day - min(day) OVER (PARTITION BY server_name, report, delivery_type, run)) // 7 AS piece
    FROM runs
)
SELECT server_name, report, delivery_type,
    (row_number() OVER (PARTITION BY server_name, report, delivery_type ORDER BY min(day)))::INT
        AS chunk_no,
    min(day) AS chunk_from, max(day) AS chunk_to
FROM pieces
GROUP BY server_name, report, delivery_type, run, piece
