WITH unknown AS (
    SELECT symbol, count(DISTINCT bar_id) AS records, count(DISTINCT run_id) AS runs,
           min(trade_date) AS first_date, max(trade_date) AS last_date
    FROM daily_bars ANTI JOIN listings USING (symbol)
    GROUP BY symbol
)
SELECT u.*, l.symbol AS suggested_symbol, l.company AS suggested_company
FROM unknown u
LEFT JOIN listings l
    ON translate(trim(u.symbol, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
     = translate(trim(l.symbol, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
QUALIFY row_number() OVER (PARTITION BY u.symbol ORDER BY l.symbol) = 1
