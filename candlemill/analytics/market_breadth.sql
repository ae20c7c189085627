WITH compared AS (
    SELECT *, max(close_price) OVER earlier AS earlier_high
    FROM ($averaged_bars)
    WINDOW earlier AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), counted AS (
    SELECT date, count(*) AS symbols,
           count(*) FILTER (close_price > previous_close) AS advancers,
           count(*) FILTER (close_price < previous_close) AS decliners,
           count(*) FILTER (close_price = previous_close) AS unchanged,
           count(*) FILTER (close_price > mov_avg_14d) AS above_average,
           count(*) FILTER (close_price > earlier_high) AS record_highs
    FROM compared
    GROUP BY date
)
SELECT *, (sum(advancers - decliners) OVER (ORDER BY date))::BIGINT AS advance_decline_line FROM counted
