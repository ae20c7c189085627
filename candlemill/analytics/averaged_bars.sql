-- Symbol bars with their rounded 14-bar mean close and 7-bar mean volume.
SELECT *,
       round(((sum(close_price::VARCHAR::DECIMAL(38, 18)) OVER last_14)::VARCHAR::DOUBLE
              / count(*) OVER last_14)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS mov_avg_14d,
       round(((sum(volume::VARCHAR::DECIMAL(38, 18)) OVER last_7)::VARCHAR::DOUBLE
              / count(volume) OVER last_7)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS avg_volume_7d
FROM ($symbol_bars)
WINDOW last_14 AS (PARTITION BY symbol ORDER BY date ROWS 13 PRECEDING),
       last_7 AS (PARTITION BY symbol ORDER BY date ROWS 6 PRECEDING)
