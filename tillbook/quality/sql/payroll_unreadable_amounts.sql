SELECT sheet_id, row_no, cell_no, cells[cell_no + 1] AS raw_text,
    CASE
        WHEN amounts[cell_no + 1] IS NULL THEN 'unreadable'
        WHEN NOT isfinite(amounts[cell_no + 1]) THEN 'not_finite'
    END AS problem
FROM (SELECT *, unnest([1, 2, 3, 4, 6, 7]) AS cell_no FROM ${sheet_rows} WHERE len(cells) >= 8)
WHERE texts[cell_no + 1] <> '' AND problem IS NOT NULL
