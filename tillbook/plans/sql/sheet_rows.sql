WITH trimmed AS (
    SELECT *, list_transform(
        cells, lambda c: regexp_replace(coalesce(c, ''), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
    ) AS texts
    FROM payroll_grid
    WHERE row_no <> 0
), split AS (
    SELECT *,
        regexp_extract(texts[1], '^(\d\d?)\.(\d\d?)\.(\d{4}|\d\d)$', ['d', 'm', 'y']) AS day,
        list_transform(texts, lambda t: replace(regexp_replace(t, '[ \xA0]', '', 'g'), ',', '.'))
            AS compact
    FROM trimmed
)
SELECT sheet_id, row_no, cells, texts, texts[6] AS department,
    try(make_date(
        nullif(day.y, '0000')::INT
            + CASE WHEN length(day.y) = 4 THEN 0 WHEN day.y >= '69' THEN 1900 ELSE 2000 END,
        day.m::INT,
        day.d::INT
    )) AS oper_day,
    list_transform(compact, lambda t: CASE
        WHEN regexp_full_match(t, '(?i)[+-]?nan') THEN 'nan'::DOUBLE
        WHEN regexp_full_match(
            t, '(?i)[+-]?(inf|infinity|(\d(_?\d)*\.?|(\d(_?\d)*)?\.\d(_?\d)*)(e[+-]?\d(_?\d)*)?)'
        ) THEN coalesce(
            try_cast(replace(t, '_', '') AS DOUBLE), if(t LIKE '-%', '-inf', 'inf')::DOUBLE
        )
    END) AS amounts
FROM split
