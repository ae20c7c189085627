WITH runs AS (
    SELECT download_id, max(fetched_at) AS run_at, row_number() OVER (ORDER BY max(fetched_at), download_id) AS turn
    FROM wide_bars GROUP BY download_id
), bars AS (
    SELECT turn, company, date, [open_price, high_price, low_price, close_price, volume] AS bar
    FROM ($wide_to_long) JOIN runs USING (download_id)
    WHERE close_price > 0 AND company IS NOT NULL AND date > run_at::DATE - INTERVAL 20 YEAR
    QUALIFY row_number() OVER (PARTITION BY turn, company, date ORDER BY symbol) = 1
), versions AS (
    SELECT *, lag(bar) OVER (PARTITION BY company, date ORDER BY turn) AS replaced,
           min(turn) OVER (PARTITION BY company) AS debut
    FROM bars
), loads AS (
    SELECT download_id, turn, count(bar) AS records_loaded, min(date) AS start_date, max(date) AS end_date,
           count(bar) - count(replaced) AS inserted,
           count(replaced) FILTER (bar IS DISTINCT FROM replaced) AS corrected,
           count(DISTINCT company) FILTER (debut = turn) AS newcomers
    FROM runs LEFT JOIN versions USING (turn) GROUP BY ALL
)
SELECT download_id,
       (SELECT list_sort(list(upper(column_name))) FROM (DESCRIBE wide_bars) WHERE column_type ^@ 'STRUCT') AS tickers,
       records_loaded, start_date, end_date, inserted, corrected,
       (sum(inserted) OVER until_now)::BIGINT AS total_records, (sum(newcomers) OVER until_now)::BIGINT AS companies,
       min(start_date) OVER until_now AS earliest_date, max(end_date) OVER until_now AS latest_date
FROM loads WINDOW until_now AS (ORDER BY turn)
