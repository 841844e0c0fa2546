-- uses: load_candles
SELECT symbol, ts, max(high) OVER year AS high_52wk, min(low) OVER year AS low_52wk,
       (avg(volume::DOUBLE) OVER year)::FLOAT AS volume_52wk_avg,
       open, high, low, close, volume, created, modified, (count(*) OVER year)::INT AS timestamp_52wk_count
FROM load_candles
WINDOW year AS (PARTITION BY symbol ORDER BY epoch(ts) RANGE 364 * 86400 PRECEDING)
