WITH actions AS (
    SELECT symbol, date,
           last(dividends ORDER BY fetched_at, bar_id) FILTER (dividends IS NOT NULL) AS paid,
           last(stock_splits ORDER BY fetched_at, bar_id) FILTER (stock_splits IS NOT NULL) AS ratio
    FROM ($finite_rows)
    WHERE close_price > 0
    GROUP BY symbol, date
), steps AS (
    SELECT symbol, date, close_price, volume,
           CASE WHEN ratio > 0 THEN ratio ELSE 1 END AS split,
           coalesce((close_price + CASE WHEN paid > 0 THEN paid ELSE 0 END) * split / previous_close, 1) AS growth
    FROM ($symbol_bars) JOIN actions USING (symbol, date)
)
SELECT symbol, date, close_price,
       coalesce(product(split) OVER (series ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1) AS split_factor,
       close_price / split_factor AS adj_close,
       volume * split_factor AS adj_volume,
       100 * product(growth) OVER series AS total_return_index
FROM steps
WINDOW series AS (PARTITION BY symbol ORDER BY date)
