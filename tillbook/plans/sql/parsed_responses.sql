WITH documents AS (
    SELECT * EXCLUDE (body), CASE WHEN json_valid(body) THEN body::JSON END AS document
    FROM report_responses
)
SELECT * EXCLUDE (document),
    CASE
        WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN json_type(document, '$.data') NOT IN ('NULL', 'ARRAY') THEN 'malformed'
        WHEN coalesce(json_array_length(document, '$.data'), 0) = 0 THEN 'no_data'
        ELSE 'ok'
    END AS verdict,
    json_extract(document, '$.data[*]') AS elements
FROM documents
