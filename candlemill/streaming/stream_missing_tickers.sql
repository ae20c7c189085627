WITH answers AS (
    SELECT run_id, symbol, min(fetched_at) AS first_fetched_at FROM ($finite_rows) WHERE close_price > 0 GROUP BY ALL
)
SELECT run_id, symbol, started_at, attempt,
       CASE WHEN first_fetched_at IS NULL THEN 'missing' ELSE 'late' END AS status, first_fetched_at
FROM ($requested_symbols) LEFT JOIN answers USING (run_id, symbol)
WHERE first_fetched_at IS NULL OR first_fetched_at > started_at + INTERVAL 5 MINUTE
