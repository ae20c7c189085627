SELECT company, date, symbol, bar_id, open_price, high_price, low_price, close_price, volume, fetched_at,
       min(fetched_at) OVER same_bar AS first_fetched_at
FROM ($finite_rows) JOIN listings USING (symbol)
WHERE close_price > 0
WINDOW same_bar AS (PARTITION BY company, date)
QUALIFY row_number() OVER (same_bar ORDER BY fetched_at DESC, bar_id DESC) = 1
