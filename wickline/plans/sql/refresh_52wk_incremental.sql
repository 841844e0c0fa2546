-- uses: merge_candle_updates, candles_52wk
WITH fresh AS (
    SELECT symbol, ts, open, high, low, close, volume, max(high) OVER year AS high_52wk, min(low) OVER year AS low_52wk,
           (avg(volume::DOUBLE) OVER year)::FLOAT AS volume_52wk_avg, (count(*) OVER year)::INT AS timestamp_52wk_count
    FROM merge_candle_updates
    WINDOW year AS (PARTITION BY symbol ORDER BY epoch(ts) RANGE 364 * 86400 PRECEDING)
    QUALIFY bool_or(action IN ('insert', 'update')) OVER year
), former AS (
    SELECT * EXCLUDE (created, modified)
             REPLACE (volume_52wk_avg::FLOAT AS volume_52wk_avg, timestamp_52wk_count::INT AS timestamp_52wk_count)
    FROM candles_52wk
)
SELECT fresh.*,
       CASE WHEN former.ts IS NULL THEN 'insert'
            WHEN fresh IS DISTINCT FROM former THEN 'update' ELSE 'noop' END AS action
FROM fresh LEFT JOIN former ON fresh.symbol = former.symbol AND fresh.ts = former.ts
