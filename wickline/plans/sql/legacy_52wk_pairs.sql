-- Each key of the legacy tables with its recomputed row, its stored row, and what is wrong with that.
WITH fresh AS (
    SELECT *, max(high) OVER year AS high_52wk, min(low) OVER year AS low_52wk,
           (avg(volume::DOUBLE) OVER year)::FLOAT AS volume_52wk_avg, (count(*) OVER year)::INT AS timestamp_52wk_count
    FROM legacy_candles
    WINDOW year AS (PARTITION BY symbol ORDER BY epoch(ts) RANGE 364 * 86400 PRECEDING)
)
SELECT symbol, ts, f, s,
       concat_ws(',',
           if(f.open IS DISTINCT FROM s.open, 'open', NULL),
           if(f.high IS DISTINCT FROM s.high, 'high', NULL),
           if(f.low IS DISTINCT FROM s.low, 'low', NULL),
           if(f.close IS DISTINCT FROM s.close, 'close', NULL),
           if(f.volume IS DISTINCT FROM s.volume, 'volume', NULL),
           if(f.high_52wk IS DISTINCT FROM s.high_52wk, 'high_52wk', NULL),
           if(f.low_52wk IS DISTINCT FROM s.low_52wk, 'low_52wk', NULL),
           if(f.volume_52wk_avg IS DISTINCT FROM s.volume_52wk_avg, 'volume_52wk_avg', NULL),
           if(f.timestamp_52wk_count IS DISTINCT FROM s.timestamp_52wk_count, 'timestamp_52wk_count', NULL)
       ) AS differing,
       CASE WHEN s.ts IS NULL THEN 'missing' WHEN f.ts IS NULL THEN 'orphan' WHEN differing <> '' THEN 'stale' END AS problem
FROM fresh f FULL JOIN legacy_candles_52wk s USING (symbol, ts)
