-- The current bar of every listed company and date.
SELECT * FROM ($finite_rows) JOIN listings USING (symbol)
WHERE close_price > 0
QUALIFY row_number() OVER (PARTITION BY company, date ORDER BY fetched_at DESC, bar_id DESC) = 1
