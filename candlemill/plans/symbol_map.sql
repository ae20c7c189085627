SELECT daily_bars.*, company FROM daily_bars LEFT JOIN listings USING (symbol)
