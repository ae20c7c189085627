SELECT count(*) AS total_records,
       count(DISTINCT company) AS companies,
       min(trade_date) AS earliest_date,
       max(trade_date) AS latest_date,
       count(*) - count(company) AS unmapped_records,
       count(company) - count(DISTINCT (company, trade_date::DATE)) FILTER (company IS NOT NULL) AS repeated_records,
       (SELECT count(DISTINCT company) FROM listings ANTI JOIN stored_bars USING (company)) AS missing_companies
FROM stored_bars
