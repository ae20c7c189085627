SELECT sector, date, count(*) AS members, avg(return_pct) AS mean_return, stddev_samp(return_pct) AS dispersion,
       100 * product(1 + avg(return_pct) / 100) OVER (PARTITION BY sector ORDER BY date) AS index_level
FROM ($symbol_bars) JOIN listings USING (symbol)
WHERE return_pct IS NOT NULL AND sector IS NOT NULL
GROUP BY sector, date
