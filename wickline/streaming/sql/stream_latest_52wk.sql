-- uses: merge_candle_updates
SELECT symbol, ts, close, max(high) OVER year AS high_52wk, min(low) OVER year AS low_52wk,
       avg(volume::DOUBLE) OVER year AS volume_52wk_avg, count(*) OVER year AS timestamp_52wk_count
FROM merge_candle_updates
WINDOW year AS (PARTITION BY symbol ORDER BY epoch(ts) RANGE 364 * 86400 PRECEDING)
QUALIFY ts = max(ts) OVER (PARTITION BY symbol)
