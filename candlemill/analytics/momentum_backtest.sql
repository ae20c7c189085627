WITH months AS (
    SELECT symbol, date_trunc('month', date)::DATE AS month, product(coalesce(
        (close_price + if(dividends > 0, dividends, 0)) * if(stock_splits > 0, stock_splits, 1) / previous_close, 1
    ) ORDER BY date) AS growth
    FROM ($symbol_bars) GROUP BY ALL
), formed AS (
    SELECT symbol, (month + to_months(ahead::INT))::DATE AS held_in,
           round((product(growth ORDER BY month) - 1) * 100, 6) AS past_return
    FROM months, range(1, 7) AS steps(ahead)
    GROUP BY ALL HAVING count(*) = 6
), held AS (
    SELECT symbol, held_in AS month, count(*) OVER (PARTITION BY held_in) AS n,
           5 * (row_number() OVER (PARTITION BY held_in ORDER BY past_return, symbol) - 1) // n + 1 AS quintile
    FROM formed WHERE held_in <= (SELECT max(months.month) FROM months)
    QUALIFY n >= 5
), portfolios AS (
    SELECT held.month, held.quintile, count(*) AS members, count(*) - count(earlier.symbol) AS entrants,
           avg((coalesce(growth, 1) - 1) * 100) AS mean_return
    FROM held
    LEFT JOIN months USING (symbol, month)
    LEFT JOIN held AS earlier
        ON (earlier.symbol, earlier.quintile) = (held.symbol, held.quintile)
        AND earlier.month + INTERVAL 1 MONTH = held.month
    GROUP BY ALL
)
SELECT *, 100 * product(1 + mean_return / 100) OVER (PARTITION BY quintile ORDER BY month) AS index_level
FROM portfolios
