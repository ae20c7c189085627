WITH marked AS (
    SELECT *, coalesce(high_price = low_price AND coalesce(volume, 0) = 0, false) AS halted,
           lead(date) OVER series AS next_date, lead(return_pct) OVER series AS next_return,
           row_number() OVER series AS position
    FROM ($symbol_bars)
    WINDOW series AS (PARTITION BY symbol ORDER BY date)
), runs AS (
    SELECT *, position - row_number() OVER (PARTITION BY symbol ORDER BY date) AS run FROM marked WHERE halted
)
SELECT symbol, min(date) AS start_date, max(date) AS end_date, count(*) AS bars,
       last(next_date ORDER BY date) AS resumed_on, last(next_return ORDER BY date) AS resume_return
FROM runs
GROUP BY symbol, run
