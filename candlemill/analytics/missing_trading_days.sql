WITH covered AS (
    SELECT DISTINCT symbol, date AS trade_date, true AS present FROM ($finite_rows)
    WHERE close_price > 0 AND date IN (SELECT trade_date FROM market_days)
), grid AS (
    SELECT symbol, trade_date, present,
           count(present) OVER (PARTITION BY symbol ORDER BY trade_date) AS covered_before,
           count(present) OVER (PARTITION BY symbol) AS covered_in_all
    FROM (SELECT symbol, min(trade_date) AS first_day FROM covered GROUP BY symbol)
    JOIN market_days ON trade_date >= first_day
    LEFT JOIN covered USING (symbol, trade_date)
)
SELECT symbol, min(trade_date) AS gap_start, max(trade_date) AS gap_end, count(*)::INTEGER AS missing_days,
       covered_before = covered_in_all AS open_ended
FROM grid
WHERE present IS NULL
GROUP BY symbol, covered_before, covered_in_all
