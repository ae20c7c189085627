WITH flagged AS (
    SELECT DISTINCT bar_id, symbol, date,
           coalesce(close_price <= 0, true) AS invalid_close,
           symbol NOT IN (SELECT symbol FROM listings) AS unknown_symbol,
           open_price IS NULL OR high_price IS NULL OR low_price IS NULL OR volume IS NULL AS missing_field,
           coalesce(low_price <= 0 OR low_price > high_price OR open_price < low_price OR open_price > high_price
                    OR close_price < low_price OR close_price > high_price, false) AS bad_range,
           coalesce(volume < 0, false) AS negative_volume,
           date NOT IN (SELECT trade_date FROM market_days) AS off_calendar
    FROM ($finite_rows)
)
SELECT *, invalid_close OR unknown_symbol AS quarantined
FROM flagged
WHERE invalid_close OR unknown_symbol OR missing_field OR bad_range OR negative_volume OR off_calendar
