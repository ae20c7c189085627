WITH requests AS (
    SELECT run_id, symbol, started_at::DATE AS anchor, coalesce(lookback, '20y') AS span,
           regexp_full_match(span, '[1-9][0-9]{0,2}(d|mo|y)|ytd|max') AS well_formed,
           try_cast(regexp_extract(span, '^[0-9]{1,3}') AS INTEGER) AS n,
           CASE WHEN NOT well_formed THEN NULL
                WHEN span = 'max' THEN DATE '0001-01-01' - 1
                WHEN span = 'ytd' THEN make_date(year(anchor) - 1, 12, 31)
                WHEN span LIKE '%d' THEN anchor - n
                WHEN span LIKE '%mo' THEN (anchor - to_months(n))::DATE
                ELSE (anchor - to_years(n))::DATE END AS day_before
    FROM ($requested_symbols)
)
SELECT r.run_id, r.symbol,
       CASE WHEN NOT well_formed THEN 'bad_period' WHEN count(date) = 0 THEN 'no_data' ELSE 'ok' END AS status,
       count(date) AS bars, min(date) AS start_date, max(date) AS end_date,
       (arg_max(close_price, date) - arg_min(close_price, date)) / arg_min(close_price, date) * 100 AS period_return
FROM requests r LEFT JOIN ($symbol_bars) b ON b.symbol = r.symbol AND date > day_before AND date <= anchor
GROUP BY r.run_id, r.symbol, well_formed
