SELECT date,
       CASE WHEN daily_return_pct > 0 THEN 'gainer' ELSE 'loser' END AS side,
       (row_number() OVER (PARTITION BY date, side ORDER BY abs(daily_return_pct) DESC, symbol))::INTEGER AS position,
       symbol, close_price, daily_return_pct, relative_performance
FROM ($relative_returns)
WHERE daily_return_pct <> 0
QUALIFY position <= 10
