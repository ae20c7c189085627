SELECT * FROM daily_bars WHERE symbol IN (SELECT unnest(tickers) FROM fetch_runs)
