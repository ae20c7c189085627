WITH bars AS (
    SELECT company, symbol, date, count(*) OVER same_day AS symbols, count(DISTINCT close_price) OVER same_day AS closes
    FROM ($symbol_bars) JOIN listings USING (symbol)
    WHERE company IN (SELECT company FROM listings GROUP BY company HAVING count(*) > 1)
    WINDOW same_day AS (PARTITION BY company, date)
)
SELECT company, symbol, min(date) AS first_date, max(date) AS last_date, count(*) AS bars,
       count(*) FILTER (symbols > 1) AS shared_days, count(*) FILTER (closes > 1) AS disputed_days
FROM bars
GROUP BY company, symbol
