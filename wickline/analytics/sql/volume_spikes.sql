SELECT symbol, ts, industry, volume, volume_52wk_avg, volume::DOUBLE / volume_52wk_avg AS multiple
FROM (
    SELECT symbol, ts, volume, avg(volume::DOUBLE) OVER year AS volume_52wk_avg, count(volume) OVER year AS volumes
    FROM stage_candles
    WINDOW year AS (PARTITION BY symbol ORDER BY epoch(ts) RANGE 364 * 86400 PRECEDING)
) LEFT JOIN stage_profiles USING (symbol)
WHERE volumes >= 20 AND volume_52wk_avg > 0 AND volume::DOUBLE > 3 * volume_52wk_avg
