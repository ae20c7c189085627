WITH islands AS (
    SELECT *, sign(relative_performance) AS direction,
           row_number() OVER (PARTITION BY symbol ORDER BY date)
               - row_number() OVER (PARTITION BY symbol, sign(relative_performance) ORDER BY date) AS island
    FROM ($relative_returns)
)
SELECT symbol, min(date) AS start_date, max(date) AS end_date,
       CASE WHEN direction > 0 THEN 'ahead' ELSE 'behind' END AS side,
       count(*) AS bars, sum(relative_performance) AS total_relative
FROM islands
WHERE direction <> 0
GROUP BY symbol, direction, island
HAVING count(*) >= 5
