-- The current bar of every run, company and date, among the tickers that the run asked for.
SELECT landed.*, company
FROM ($finite_rows) landed JOIN ($requested_symbols) USING (run_id, symbol) JOIN listings USING (symbol)
WHERE close_price > 0
QUALIFY row_number() OVER (PARTITION BY run_id, company, date ORDER BY fetched_at DESC, bar_id DESC) = 1
