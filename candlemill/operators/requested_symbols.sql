-- One row per run and distinct ticker.
SELECT DISTINCT * FROM (SELECT * EXCLUDE (tickers), unnest(tickers) AS symbol FROM fetch_runs)
WHERE symbol IS NOT NULL
