-- uses: candle_versions, load_candles
SELECT load_candles.*, action
FROM load_candles JOIN (
    SELECT symbol, ts,
           CASE WHEN min(step) > 0 THEN 'insert' WHEN bool_or(changes AND step > 0) THEN 'update'
                WHEN max(step) > 0 THEN 'noop' ELSE 'keep' END AS action
    FROM candle_versions GROUP BY symbol, ts
) USING (symbol, ts)
WHERE ts BETWEEN TIMESTAMPTZ '2023-01-01 00:00:00-06' AND TIMESTAMPTZ '2023-12-31 00:00:00-06'
