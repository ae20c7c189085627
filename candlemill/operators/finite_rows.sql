-- The landed rows, with null in place of NaN and the infinities.
SELECT bar_id, run_id, symbol, trade_date AS date, fetched_at,
       CASE WHEN isfinite(open_price) THEN open_price END AS open_price,
       CASE WHEN isfinite(high_price) THEN high_price END AS high_price,
       CASE WHEN isfinite(low_price) THEN low_price END AS low_price,
       CASE WHEN isfinite(close_price) THEN close_price END AS close_price,
       CASE WHEN isfinite(volume) THEN volume END AS volume,
       CASE WHEN isfinite(dividends) THEN dividends END AS dividends,
       CASE WHEN isfinite(stock_splits) THEN stock_splits END AS stock_splits
FROM daily_bars
