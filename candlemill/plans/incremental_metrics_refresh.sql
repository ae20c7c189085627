WITH recomputed AS ($company_metrics),
earlier AS (
    WITH bars AS (
        SELECT *, 0 AS scope FROM ($finite_rows) JOIN listings USING (symbol)
        WHERE close_price > 0 AND fetched_at::DATE < (SELECT max(fetched_at)::DATE FROM daily_bars)
        QUALIFY row_number() OVER (PARTITION BY company, date ORDER BY fetched_at DESC, bar_id DESC) = 1
    )
    SELECT * EXCLUDE (scope) FROM ($bar_metrics)
)
SELECT differing.*, CASE WHEN earlier.close_price IS NULL THEN 'new' ELSE 'changed' END AS action
FROM (FROM recomputed EXCEPT FROM earlier) differing LEFT JOIN earlier USING (date, company)
