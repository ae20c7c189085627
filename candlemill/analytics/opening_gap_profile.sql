WITH opened AS (
    SELECT *,
           round(((open_price - previous_close) / previous_close * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS gap_pct
    FROM ($symbol_bars)
    WHERE open_price > 0 AND high_price > 0 AND low_price > 0
)
SELECT year(date)::INTEGER AS year,
       CASE WHEN gap_pct > 0 THEN 'up' ELSE 'down' END AS direction,
       least(floor(abs(gap_pct)), 5)::INTEGER AS size,
       count(*) AS gaps,
       count(*) FILTER (gap_pct > 0 AND low_price <= previous_close OR gap_pct < 0 AND high_price >= previous_close)
           AS filled,
       avg((close_price - open_price) / open_price * 100) AS mean_session_return
FROM opened
WHERE gap_pct <> 0
GROUP BY ALL
