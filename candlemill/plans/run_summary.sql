SELECT run_id, tickers, count(date) AS records_loaded, min(date) AS start_date, max(date) AS end_date,
       CASE WHEN run_id IN (SELECT run_id FROM daily_bars) THEN 'loaded' ELSE 'no_data' END AS status
FROM fetch_runs LEFT JOIN ($run_bars) USING (run_id)
GROUP BY run_id, tickers
