WITH paired AS (
    SELECT symbol, return_pct AS own, avg(return_pct) OVER (PARTITION BY date) AS market
    FROM ($symbol_bars)
    WHERE return_pct IS NOT NULL
)
SELECT symbol, count(*) AS observations,
       CASE WHEN min(market) < max(market) THEN regr_slope(own, market) END AS beta,
       CASE WHEN min(market) < max(market) THEN regr_intercept(own, market) END AS alpha,
       CASE WHEN min(market) < max(market) AND min(own) < max(own) THEN corr(own, market) END AS correlation
FROM paired
GROUP BY symbol
HAVING count(*) >= 30
