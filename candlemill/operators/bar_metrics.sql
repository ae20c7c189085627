-- The twelve metrics of a relation `bars`, computed separately for each value of its column `scope`.
-- Rounding goes through the decimal text of a double, and means add exactly.
WITH lagged AS (
    SELECT *,
           lag(close_price) OVER series AS previous_close,
           first_value(close_price) OVER series AS first_close,
           round(((close_price - previous_close) / previous_close * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE
               AS daily_return_pct
    FROM bars
    WINDOW series AS (PARTITION BY scope, company ORDER BY date)
), framed AS (
    SELECT *,
           (sum(close_price::VARCHAR::DECIMAL(38, 18)) OVER last_14)::VARCHAR::DOUBLE / count(*) OVER last_14
               AS mean_close,
           (sum(volume::VARCHAR::DECIMAL(38, 18)) OVER last_7)::VARCHAR::DOUBLE / count(volume) OVER last_7
               AS mean_volume,
           list_stddev_samp(list(daily_return_pct) OVER last_7) AS deviation,
           (sum(daily_return_pct::VARCHAR::DECIMAL(38, 2)) OVER peers)::VARCHAR::DOUBLE
               / count(daily_return_pct) OVER peers AS sector_avg_return
    FROM lagged
    WINDOW last_14 AS (PARTITION BY scope, company ORDER BY date ROWS 13 PRECEDING),
           last_7 AS (PARTITION BY scope, company ORDER BY date ROWS 6 PRECEDING),
           peers AS (PARTITION BY scope, date)
)
SELECT scope, date, company, open_price, high_price, low_price, close_price, volume, previous_close, daily_return_pct,
       round((high_price - low_price)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS daily_range,
       round(((high_price - low_price) / nullif(low_price, 0) * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE
           AS daily_range_pct,
       round(((open_price - previous_close) / previous_close * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS gap_pct,
       round(mean_close::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS mov_avg_14d,
       round(deviation::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS volatility_7d,
       round(mean_volume::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS avg_volume_7d,
       round((volume / nullif(avg_volume_7d, 0))::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS volume_ratio,
       sector_avg_return,
       round((daily_return_pct - sector_avg_return)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS relative_performance,
       round(((close_price - first_close) / first_close * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE
           AS cumulative_return
FROM framed
