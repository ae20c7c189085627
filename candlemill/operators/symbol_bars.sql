-- The current bar of every symbol and date, with its return.
SELECT *,
       lag(close_price) OVER (PARTITION BY symbol ORDER BY date) AS previous_close,
       (close_price - previous_close) / previous_close * 100 AS return_pct,
       round(return_pct::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS daily_return_pct
FROM (
    SELECT * FROM ($finite_rows)
    WHERE close_price > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC, bar_id DESC) = 1
)
