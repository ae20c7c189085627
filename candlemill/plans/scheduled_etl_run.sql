WITH bars AS (
    SELECT *, download_id AS scope FROM ($wide_to_long)
    WHERE close_price > 0 AND company IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY download_id, company, date ORDER BY symbol) = 1
)
SELECT scope AS download_id, * EXCLUDE (scope) FROM ($bar_metrics)
