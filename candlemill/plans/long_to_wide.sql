WITH requests AS ($requested_symbols),
cells AS (
    SELECT run_id, symbol, date, close_price, volume FROM ($finite_rows) JOIN requests USING (run_id, symbol)
    QUALIFY row_number() OVER (PARTITION BY run_id, symbol, date ORDER BY fetched_at DESC, bar_id DESC) = 1
)
SELECT run_id, date,
       list(symbol ORDER BY symbol) AS symbols,
       list(close_price ORDER BY symbol) AS closes,
       list(volume ORDER BY symbol) AS volumes
FROM (SELECT DISTINCT run_id, date FROM cells)
JOIN requests USING (run_id)
LEFT JOIN cells USING (run_id, symbol, date)
GROUP BY run_id, date
