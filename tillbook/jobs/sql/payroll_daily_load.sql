SELECT department, oper_day,
    coalesce(amounts[2], 0) AS fot_povar,
    coalesce(amounts[3], 0) AS fot_kur,
    coalesce(amounts[4], 0) AS fot_ofis,
    coalesce(amounts[5], 0) AS fot_uborsh,
    coalesce(amounts[7], 0) AS reklama_budget,
    coalesce(amounts[8], 0) AS fot_reklamy
FROM ${sheet_rows}
WHERE len(cells) >= 8 AND oper_day IS NOT NULL AND department <> ''
QUALIFY row_number() OVER (PARTITION BY department, oper_day ORDER BY sheet_id DESC, row_no DESC) = 1
