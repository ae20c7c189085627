WITH answers AS (
    SELECT run_id, symbol, count(DISTINCT date) AS bars FROM ($finite_rows) WHERE close_price > 0 GROUP BY ALL
),
attempts AS (
    SELECT started_at::DATE AS run_day, (watchlist_id, symbol) AS request, attempt, bars,
           min(attempt) FILTER (bars > 0) OVER (PARTITION BY run_day, request) AS answered_by
    FROM ($requested_symbols) LEFT JOIN answers USING (run_id, symbol)
)
SELECT run_day, count(DISTINCT request) AS requests,
       count(DISTINCT request) FILTER (answered_by <= 1) AS answered_at_once,
       count(DISTINCT request) FILTER (answered_by > 1) AS saved_by_retry,
       count(DISTINCT request) FILTER (answered_by IS NULL) AS unanswered,
       coalesce(sum(bars) FILTER (attempt > answered_by), 0)::BIGINT AS needless_bars
FROM attempts
GROUP BY run_day
