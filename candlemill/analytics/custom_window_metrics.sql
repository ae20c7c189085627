SELECT symbol, date,
       avg(close_price) OVER (series ROWS 49 PRECEDING) AS mov_avg_50d,
       avg(close_price) OVER (series ROWS 199 PRECEDING) AS mov_avg_200d,
       stddev_samp(return_pct) OVER (series ROWS 29 PRECEDING) AS volatility_30d,
       avg(volume) OVER (series ROWS 29 PRECEDING) AS avg_volume_30d,
       max(close_price) OVER (series ROWS 251 PRECEDING) AS high_252d,
       min(close_price) OVER (series ROWS 251 PRECEDING) AS low_252d
FROM ($symbol_bars)
WINDOW series AS (PARTITION BY symbol ORDER BY date)
