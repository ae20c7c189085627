WITH requests AS ($requested_symbols),
moves AS (SELECT symbol, date, return_pct FROM ($symbol_bars) WHERE return_pct IS NOT NULL),
pairs AS (
    SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(DISTINCT a.watchlist_id) AS watchlists
    FROM requests a JOIN requests b ON a.run_id = b.run_id AND a.symbol < b.symbol
    GROUP BY ALL
)
SELECT symbol_a, symbol_b, watchlists, count(*) AS common_days,
       CASE WHEN min(a.return_pct) < max(a.return_pct) AND min(b.return_pct) < max(b.return_pct)
            THEN corr(a.return_pct, b.return_pct) END AS correlation
FROM pairs JOIN moves a ON a.symbol = symbol_a JOIN moves b ON b.symbol = symbol_b AND b.date = a.date
GROUP BY symbol_a, symbol_b, watchlists
HAVING count(*) >= 30
