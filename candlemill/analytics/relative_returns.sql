-- Symbol bars that have a return, with its lead over the mean return of their date.
SELECT *,
       (sum(daily_return_pct::VARCHAR::DECIMAL(38, 2)) OVER market)::VARCHAR::DOUBLE / count(*) OVER market AS mean,
       round((daily_return_pct - mean)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS relative_performance
FROM ($symbol_bars)
WHERE daily_return_pct IS NOT NULL
WINDOW market AS (PARTITION BY date)
