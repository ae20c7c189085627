SELECT company, count(*) AS total_records, count(DISTINCT date) AS trading_days,
       total_records - trading_days AS repeated_records,
       min(date) AS earliest_date, max(date) AS latest_date, max(created_at) AS last_created_at
FROM ($stored_by_day)
GROUP BY company
