SELECT date_trunc('hour', fetched_at) AS hour_start,
       count(*) AS records,
       count(*) FILTER (close_price IS NULL OR close_price <= 0) AS invalid_closes,
       count(*) FILTER (company IS NULL) AS unmapped,
       count(*) FILTER (fetched_at::DATE - date > 7) AS backfill,
       max(date) AS latest_date
FROM (SELECT DISTINCT * FROM ($finite_rows)) LEFT JOIN listings USING (symbol)
GROUP BY hour_start
