WITH checked AS (
    SELECT *, CASE
        WHEN len(cells) < 8 THEN 'short_row'
        WHEN oper_day IS NULL THEN 'bad_day'
        WHEN department = '' THEN 'no_department'
    END AS fault
    FROM ${sheet_rows}
)
SELECT sheet_id, row_no, coalesce(fault, 'superseded') AS reason,
    CASE WHEN fault IS NULL THEN first_value(sheet_id) OVER latest_first END AS winner_sheet_id,
    CASE WHEN fault IS NULL THEN first_value(row_no) OVER latest_first END AS winner_row_no
FROM checked
WINDOW latest_first AS (PARTITION BY fault, department, oper_day ORDER BY sheet_id DESC, row_no DESC)
QUALIFY fault IS NOT NULL OR row_number() OVER latest_first > 1
