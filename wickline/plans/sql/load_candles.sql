-- uses: candle_versions
SELECT * EXCLUDE (step, changes, first_created) REPLACE (first_created AS created)
FROM candle_versions WHERE changes QUALIFY step = max(step) OVER (PARTITION BY symbol, ts)
