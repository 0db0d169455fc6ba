SELECT DISTINCT *, moved_at::DATE AS oper_day FROM stock_moves
