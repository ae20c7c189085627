SELECT *, min(created_at) OVER same_day AS first_created_at, count(*) OVER same_day AS copies
FROM ($stored_by_day)
WHERE company IS NOT NULL AND close_price > 0
WINDOW same_day AS (PARTITION BY company, date)
QUALIFY row_id = max(row_id) OVER same_day
