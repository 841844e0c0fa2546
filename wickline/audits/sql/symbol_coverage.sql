-- uses: high_water_marks
SELECT symbol, symbol IN (SELECT symbol FROM stage_profiles) AS has_profile,
       count(ts) AS candles, min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) FILTER (epoch_us(candle.created) - epoch_us(ts) > 14 * 86400e6) AS late_candles,
       count(ts) FILTER (latest_ts IS NULL OR ts > latest_ts) AS unconfirmed,
       CASE WHEN count(ts) = 0 THEN 'empty'
            WHEN epoch(max(ts)) < (SELECT epoch(max(ts)) FROM stage_candles) - 14 * 86400 THEN 'stale'
            ELSE 'current' END AS status
FROM stage_stocks LEFT JOIN stage_candles candle USING (symbol) LEFT JOIN high_water_marks USING (symbol)
GROUP BY symbol
