WITH objects AS (
    SELECT *, count(*) OVER (PARTITION BY report) AS report_rows
    FROM ${response_elements}
    WHERE json_type(e) = 'OBJECT'
), fields AS (
    SELECT *, unnest(json_keys(e)) AS field FROM objects
)
SELECT report, field,
    count(e ->> ('/' || field)) AS rows_filled,
    count(*) - rows_filled AS rows_null,
    max(report_rows) - count(*) AS rows_absent,
    min(response_id) AS first_response_id,
    max(response_id) AS last_response_id
FROM fields
GROUP BY report, field
