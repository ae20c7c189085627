WITH landed AS (
    SELECT date, company, [open_price, high_price, low_price, close_price, volume] AS bar FROM ($company_bars)
), held AS (
    SELECT date, company, [open_price, high_price, low_price, close_price, volume] AS earlier FROM ($stored_by_day)
    WHERE company IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY company, date ORDER BY row_id DESC) = 1
), paired AS (
    SELECT *, coalesce(bar, earlier) AS merged FROM landed FULL JOIN held USING (date, company)
)
SELECT date, company, merged[1] AS open_price, merged[2] AS high_price, merged[3] AS low_price,
       merged[4] AS close_price, merged[5] AS volume, earlier[4] AS old_close,
       CASE WHEN earlier IS NULL THEN 'inserted'
            WHEN bar IS NULL THEN 'kept'
            WHEN bar IS NOT DISTINCT FROM earlier THEN 'unchanged'
            ELSE 'updated' END AS action
FROM paired
