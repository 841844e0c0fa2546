SELECT symbol, ts, open, high, low, close, volume, created, modified,
       max(high) OVER year AS high_52wk, min(low) OVER year AS low_52wk,
       avg(volume::DOUBLE) OVER year AS volume_52wk_avg, count(*) OVER year AS timestamp_52wk_count
FROM stage_candles
WINDOW year AS (PARTITION BY symbol ORDER BY epoch(ts) RANGE 364 * 86400 PRECEDING)
