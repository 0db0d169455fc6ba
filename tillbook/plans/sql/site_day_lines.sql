SELECT * FROM ${live_lines} WHERE department <> '' AND oper_day IS NOT NULL
