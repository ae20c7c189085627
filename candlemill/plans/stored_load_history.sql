WITH marked AS (
    SELECT *,
           company IS NOT NULL AND row_id = min(row_id) OVER same_bar AS is_first,
           company IS NOT NULL AND row_id = max(row_id) OVER same_bar AS is_last
    FROM ($stored_by_day)
    WINDOW same_bar AS (PARTITION BY company, date)
)
SELECT created_at, count(*) AS records, count(DISTINCT company) AS companies,
       min(date) AS earliest_date, max(date) AS latest_date,
       count(*) FILTER (company IS NULL) AS unmapped_records,
       count(*) FILTER (is_first) AS new_records,
       count(*) FILTER (is_last) AS current_records
FROM marked
GROUP BY created_at
