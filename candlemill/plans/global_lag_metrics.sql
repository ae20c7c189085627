WITH lagged AS (
    SELECT date, company, symbol, close_price,
           lag(close_price) OVER (ORDER BY date, symbol) AS previous_close,
           round(((close_price - previous_close) / previous_close * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE
               AS daily_return_pct,
           round(((open_price - previous_close) / previous_close * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS gap_pct
    FROM ($company_bars)
)
SELECT *,
       round(list_stddev_samp(list(daily_return_pct) OVER last_7)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE
           AS volatility_7d,
       (sum(daily_return_pct::VARCHAR::DECIMAL(38, 2)) OVER peers)::VARCHAR::DOUBLE
           / count(daily_return_pct) OVER peers AS sector_avg_return,
       round((daily_return_pct - sector_avg_return)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS relative_performance
FROM lagged
WINDOW last_7 AS (PARTITION BY company ORDER BY date ROWS 6 PRECEDING), peers AS (PARTITION BY date)
