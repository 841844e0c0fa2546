SELECT symbol, ts,
       max(high) OVER w4 AS high_4wk, min(low) OVER w4 AS low_4wk, avg(volume::DOUBLE) OVER w4 AS volume_4wk_avg,
       max(high) OVER w13 AS high_13wk, min(low) OVER w13 AS low_13wk, avg(volume::DOUBLE) OVER w13 AS volume_13wk_avg,
       max(high) OVER w26 AS high_26wk, min(low) OVER w26 AS low_26wk, avg(volume::DOUBLE) OVER w26 AS volume_26wk_avg
FROM stage_candles
WINDOW w4 AS (PARTITION BY symbol ORDER BY epoch(ts) RANGE 28 * 86400 PRECEDING),
       w13 AS (PARTITION BY symbol ORDER BY epoch(ts) RANGE 91 * 86400 PRECEDING),
       w26 AS (PARTITION BY symbol ORDER BY epoch(ts) RANGE 182 * 86400 PRECEDING)
