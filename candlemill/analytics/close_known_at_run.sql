WITH answered AS (
    SELECT r.run_id, r.symbol, started_at,
           max({'date': date, 'fetched_at': fetched_at, 'bar_id': bar_id, 'close_price': close_price}) AS known
    FROM ($requested_symbols) r
    LEFT JOIN (SELECT * FROM ($finite_rows) WHERE close_price > 0) b ON b.symbol = r.symbol AND fetched_at < started_at
    GROUP BY ALL
)
SELECT run_id, symbol, known.date AS known_date, known.close_price AS known_close, known.fetched_at AS known_at,
       (started_at::DATE - known.date)::INTEGER AS days_behind
FROM answered
