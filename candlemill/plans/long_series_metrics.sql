WITH points AS (
    SELECT DISTINCT event_type, ts, event_id, value FROM events
    WHERE event_type IS NOT NULL AND ts IS NOT NULL AND event_id IS NOT NULL AND isfinite(value) AND value > 0
), lagged AS (
    SELECT *,
           lag(value) OVER series AS previous_value,
           round(((value - previous_value) / previous_value * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS return_pct,
           first_value(value) OVER series AS origin
    FROM points
    WINDOW series AS (PARTITION BY event_type ORDER BY ts, event_id, value)
)
SELECT * EXCLUDE (origin),
       round(((sum(value::VARCHAR::DECIMAL(38, 18)) OVER last_14)::VARCHAR::DOUBLE
              / count(*) OVER last_14)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS mov_avg_14,
       round(list_stddev_samp(list(return_pct) OVER last_7)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS volatility_7,
       round(((value - origin) / origin * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS cumulative_return
FROM lagged
WINDOW last_14 AS (PARTITION BY event_type ORDER BY ts, event_id, value ROWS 13 PRECEDING),
       last_7 AS (PARTITION BY event_type ORDER BY ts, event_id, value ROWS 6 PRECEDING)
