SELECT * REPLACE (nullif(document, '') AS document),
    CASE WHEN coalesce(document, '') = '' THEN oper_day END AS key_day
FROM ${distinct_moves}
