WITH bars AS (SELECT *, max(date) OVER (PARTITION BY company) AS newest FROM ($company_bars)),
bases AS (
    SELECT company,
           arg_max(close_price, date) FILTER (date < newest) AS day_ago,
           arg_max(close_price, date) FILTER (date <= newest - INTERVAL 1 MONTH) AS month_ago,
           arg_max(close_price, date) FILTER (year(date) < year(newest)) AS year_end,
           arg_max(close_price, date) FILTER (date <= newest - INTERVAL 12 MONTH) AS year_ago,
           arg_max(close_price, date) FILTER (date <= newest - INTERVAL 60 MONTH) AS five_years_ago,
           arg_min(close_price, date) AS origin,
           max(close_price) FILTER (date > newest - INTERVAL 12 MONTH) AS high_1y,
           min(close_price) FILTER (date > newest - INTERVAL 12 MONTH) AS low_1y
    FROM bars
    GROUP BY company
)
SELECT company, symbol, sector, date, close_price,
       (close_price - day_ago) / day_ago * 100 AS return_1d,
       (close_price - month_ago) / month_ago * 100 AS return_1mo,
       (close_price - year_end) / year_end * 100 AS return_ytd,
       (close_price - year_ago) / year_ago * 100 AS return_1y,
       (close_price - five_years_ago) / five_years_ago * 100 AS return_5y,
       (close_price - origin) / origin * 100 AS return_all,
       high_1y, low_1y,
       ((SELECT max(date) FROM bars) - date)::INTEGER AS days_stale
FROM bars JOIN bases USING (company)
WHERE date = newest
