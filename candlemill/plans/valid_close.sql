SELECT * FROM daily_bars WHERE isfinite(close_price) AND close_price > 0
