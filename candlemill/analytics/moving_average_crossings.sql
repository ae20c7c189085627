WITH sided AS (
    SELECT *, CASE WHEN close_price > mov_avg_14d THEN 'above' ELSE 'below' END AS side
    FROM ($averaged_bars)
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date) >= 14 AND close_price <> mov_avg_14d
), crossed AS (
    SELECT * FROM sided QUALIFY side <> lag(side) OVER (PARTITION BY symbol ORDER BY date)
)
SELECT symbol, date, side, close_price, mov_avg_14d,
       lead(date) OVER series AS next_date,
       (lead(close_price) OVER series - close_price) / close_price * 100 AS return_to_next
FROM crossed
WINDOW series AS (PARTITION BY symbol ORDER BY date)
