WITH asked AS (SELECT DISTINCT watchlist_id, symbol, started_at::DATE AS day FROM ($requested_symbols)),
left_out AS (
    SELECT watchlist_id, symbol, started_at::DATE AS dropped_on
    FROM (SELECT DISTINCT watchlist_id, symbol FROM asked) JOIN fetch_runs USING (watchlist_id)
    EXCEPT
    SELECT * FROM asked
)
SELECT asked.watchlist_id, asked.symbol, min(day) AS first_day, max(day) AS last_day, count(*) AS run_days, dropped_on
FROM asked ASOF LEFT JOIN left_out
    ON asked.watchlist_id = left_out.watchlist_id AND asked.symbol = left_out.symbol AND day < dropped_on
GROUP BY ALL
