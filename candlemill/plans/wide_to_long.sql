WITH cells AS (
    SELECT DISTINCT download_id, trade_date AS date, upper(name) AS symbol,
           CASE WHEN isfinite(bar.open_price) THEN bar.open_price END AS open_price,
           CASE WHEN isfinite(bar.high_price) THEN bar.high_price END AS high_price,
           CASE WHEN isfinite(bar.low_price) THEN bar.low_price END AS low_price,
           CASE WHEN isfinite(bar.close_price) THEN bar.close_price END AS close_price,
           CASE WHEN isfinite(bar.volume) THEN bar.volume END AS volume
    FROM (UNPIVOT wide_bars ON COLUMNS(* EXCLUDE (download_id, trade_date, fetched_at)) INTO NAME name VALUE bar)
)
SELECT download_id, date, symbol, company, open_price, high_price, low_price, close_price, volume
FROM cells LEFT JOIN listings USING (symbol)
WHERE coalesce(open_price, high_price, low_price, close_price, volume) IS NOT NULL
