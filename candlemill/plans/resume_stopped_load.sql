SELECT fetched_at::DATE AS fetch_day, count(*) AS records, count(DISTINCT bar_id) AS distinct_ids,
       count(DISTINCT company) AS companies, min(date) AS earliest_date, max(date) AS latest_date,
       sum(close_price) AS close_sum
FROM (SELECT DISTINCT * FROM ($finite_rows)) JOIN listings USING (symbol)
WHERE close_price > 0
GROUP BY fetch_day
