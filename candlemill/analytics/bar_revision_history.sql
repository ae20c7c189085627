WITH marked AS (
    SELECT *, close_price IS DISTINCT FROM lag(close_price) OVER fetch_order AS opens
    FROM (SELECT DISTINCT * FROM ($finite_rows) WHERE close_price > 0)
    WINDOW fetch_order AS (PARTITION BY symbol, date ORDER BY fetched_at, bar_id)
), numbered AS (
    SELECT *, (sum(opens::INTEGER) OVER (PARTITION BY symbol, date ORDER BY fetched_at, bar_id))::INTEGER AS version
    FROM marked
)
SELECT symbol, date, version, close_price,
       min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER versions AS valid_to,
       count(*) AS fetches,
       (close_price - lag(close_price) OVER versions) / lag(close_price) OVER versions * 100 AS change_pct
FROM numbered
GROUP BY symbol, date, version, close_price
WINDOW versions AS (PARTITION BY symbol, date ORDER BY version)
QUALIFY max(version) OVER (PARTITION BY symbol, date) > 1
