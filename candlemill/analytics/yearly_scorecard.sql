WITH scored AS (
    SELECT symbol, year(date)::INTEGER AS year, count(*) AS bars,
           coalesce(lag(arg_max(close_price, date)) OVER (PARTITION BY symbol ORDER BY year(date)),
                    arg_min(close_price, date)) AS base,
           round(((arg_max(close_price, date) - base) / base * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE
               AS year_return,
           median(return_pct) AS median_return, max(return_pct) AS best_day, min(return_pct) AS worst_day,
           stddev_samp(return_pct) AS volatility
    FROM ($symbol_bars)
    GROUP BY symbol, year(date)
)
SELECT * EXCLUDE (base), rank() OVER (PARTITION BY year ORDER BY year_return DESC) AS year_rank FROM scored
