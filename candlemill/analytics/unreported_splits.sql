WITH reported AS (
    SELECT symbol, date, last(stock_splits ORDER BY fetched_at, bar_id) FILTER (stock_splits IS NOT NULL) AS split
    FROM ($finite_rows)
    WHERE close_price > 0
    GROUP BY symbol, date
), around AS (
    SELECT *, lag(close_price, 2) OVER series AS earlier_close, lead(close_price) OVER series AS next_close
    FROM ($symbol_bars) JOIN reported USING (symbol, date)
    WINDOW series AS (PARTITION BY symbol ORDER BY date)
), ratios AS (
    SELECT unnest([1 / 20, 1 / 10, 1 / 5, 1 / 4, 1 / 3, 1 / 2, 3 / 2, 2, 3, 4, 5, 7, 10, 20]) AS likely_split
)
SELECT symbol, date, previous_close, close_price, likely_split
FROM around JOIN ratios ON abs(previous_close / close_price / likely_split - 1) <= 0.08
WHERE (split IS NULL OR split <= 0 OR split = 1)
  AND abs(earlier_close / previous_close - 1) <= 0.08
  AND abs(next_close / close_price - 1) <= 0.08
