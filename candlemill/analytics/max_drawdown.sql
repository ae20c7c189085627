WITH falls AS (
    SELECT symbol, date, close_price,
           max(close_price) OVER (PARTITION BY symbol ORDER BY date) AS peak,
           (close_price - peak) / peak * 100 AS drawdown
    FROM ($symbol_bars)
), troughs AS (
    SELECT symbol, date AS trough_date, peak AS trough_peak FROM falls
    WHERE drawdown < 0
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY drawdown, date) = 1
)
SELECT symbol, min(drawdown) AS max_drawdown,
       min(date) FILTER (close_price = trough_peak) AS peak_date,
       trough_date,
       min(date) FILTER (date > trough_date AND close_price >= trough_peak) AS recovery_date,
       arg_max(drawdown, date) AS current_drawdown
FROM falls LEFT JOIN troughs USING (symbol)
GROUP BY symbol, trough_date
