WITH holes AS (
    SELECT symbol, min(gap_start) AS first_missing, sum(missing_days)::BIGINT AS missing_days
    FROM ($missing_trading_days)
    GROUP BY symbol
), covered AS (
    SELECT symbol FROM ($finite_rows) WHERE close_price > 0 AND date IN (SELECT trade_date FROM market_days)
), offered (period, span) AS (
    VALUES ('5d', INTERVAL 5 DAY), ('1mo', INTERVAL 1 MONTH), ('3mo', INTERVAL 3 MONTH), ('6mo', INTERVAL 6 MONTH),
           ('1y', INTERVAL 1 YEAR), ('2y', INTERVAL 2 YEAR), ('5y', INTERVAL 5 YEAR), ('10y', INTERVAL 10 YEAR),
           ('20y', INTERVAL 20 YEAR)
)
SELECT symbol, company, first_missing, missing_days,
       coalesce((SELECT arg_min(period, span) FROM offered
                 WHERE first_missing > (SELECT max(trade_date) FROM market_days) - span), 'max') AS period
FROM listings JOIN holes USING (symbol)
UNION ALL
SELECT symbol, company, NULL, NULL, '20y' FROM listings ANTI JOIN covered USING (symbol)
