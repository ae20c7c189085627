WITH histories AS (
    SELECT symbol, date, return_pct AS day_return, list_sort(
        list(return_pct) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 250 PRECEDING AND 1 PRECEDING)
    ) AS history
    FROM ($symbol_bars) WHERE return_pct IS NOT NULL
)
SELECT symbol, date, day_return, history[3] AS value_at_risk, list_avg(history[:3]) AS expected_shortfall,
       day_return < history[3] AS breach, count(*) OVER recent AS tested,
       count_if(day_return < history[3]) OVER recent AS breaches
FROM histories WHERE len(history) = 250
WINDOW recent AS (PARTITION BY symbol ORDER BY date ROWS 249 PRECEDING)
