WITH calendar AS (SELECT trade_date AS date, row_number() OVER (ORDER BY trade_date) AS number FROM market_days),
bars AS (SELECT symbol, date, number, close_price FROM ($symbol_bars) JOIN calendar USING (date)),
grid AS (
    SELECT symbol, date, number
    FROM (SELECT symbol, min(date) AS first_day, max(date) AS final_day FROM bars GROUP BY symbol)
    JOIN calendar ON date BETWEEN first_day AND final_day
)
SELECT g.symbol, g.date, close_price, b.date AS source_date, (g.number - b.number)::INTEGER AS days_carried
FROM grid g ASOF JOIN bars b ON g.symbol = b.symbol AND g.date >= b.date
