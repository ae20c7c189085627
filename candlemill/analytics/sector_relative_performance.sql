SELECT symbol, date, sector, daily_return_pct,
       count(*) OVER same_day AS peers,
       (sum(daily_return_pct::VARCHAR::DECIMAL(38, 2)) OVER same_day)::VARCHAR::DOUBLE / peers AS sector_avg_return,
       round((daily_return_pct - sector_avg_return)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS relative_performance,
       rank() OVER (same_day ORDER BY daily_return_pct DESC) AS sector_rank
FROM ($symbol_bars) JOIN listings USING (symbol)
WHERE daily_return_pct IS NOT NULL AND sector IS NOT NULL
WINDOW same_day AS (PARTITION BY sector, date)
