WITH bars AS ($company_bars),
touched AS (
    SELECT year(date) FROM bars WHERE fetched_at::DATE = (SELECT max(fetched_at)::DATE FROM daily_bars)
), refreshed AS (
    SELECT date, company, close_price, true AS replaced FROM bars WHERE year(date) IN (FROM touched)
    UNION ALL
    SELECT date, company, close_price, false FROM ($stored_by_day) WHERE year(date) NOT IN (FROM touched)
)
SELECT year(date)::INTEGER AS year, replaced, count(*) AS records, count(DISTINCT company) AS companies,
       min(date) AS earliest_date, max(date) AS latest_date, sum(close_price) AS close_sum
FROM refreshed
GROUP BY ALL
