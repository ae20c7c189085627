SELECT symbol, date, close_price, daily_return_pct, mov_avg_14d,
       round(list_stddev_samp(list(daily_return_pct) OVER (series ROWS 6 PRECEDING))::VARCHAR::DECIMAL(38, 20), 2)
           ::DOUBLE AS volatility_7d,
       avg_volume_7d,
       round(((close_price - first_value(close_price) OVER series) / first_value(close_price) OVER series * 100)
           ::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS cumulative_return
FROM ($averaged_bars)
WINDOW series AS (PARTITION BY symbol ORDER BY date)
QUALIFY lead(date) OVER series IS NULL
