WITH periods AS (
    SELECT symbol, grain, date_trunc(grain, date)::DATE AS period_start,
           first(open_price ORDER BY date) FILTER (open_price IS NOT NULL) AS open_price,
           max(high_price) AS high_price, min(low_price) AS low_price,
           last(close_price ORDER BY date) AS close_price, sum(volume) AS volume, count(*) AS bars
    FROM (SELECT *, unnest(['week', 'month', 'year']) AS grain FROM ($symbol_bars))
    GROUP BY ALL
)
SELECT *, (close_price - lag(close_price) OVER series) / lag(close_price) OVER series * 100 AS return_pct
FROM periods
WINDOW series AS (PARTITION BY symbol, grain ORDER BY period_start)
