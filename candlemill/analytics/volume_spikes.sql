SELECT symbol, date, volume, avg_volume_7d,
       round((volume / nullif(avg_volume_7d, 0))::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS volume_ratio,
       return_pct AS day_return,
       (lead(close_price, 5) OVER (PARTITION BY symbol ORDER BY date) - close_price) / close_price * 100
           AS next_5_return
FROM ($averaged_bars)
QUALIFY volume_ratio >= 2
