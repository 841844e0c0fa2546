-- uses: run_listings, profile_versions, candle_versions
WITH loaded AS (
    SELECT *, epoch(ts) >= max(epoch(ts)) OVER (PARTITION BY symbol) - 364 * 86400 AS recent
    FROM candle_versions WHERE step > 0 QUALIFY step = max(step) OVER (PARTITION BY symbol, ts)
)
SELECT symbol, description, name, count(ts) AS candles, min(ts) AS first_ts, max(ts) AS last_ts,
       max(high) FILTER (recent) AS high_52wk, min(low) FILTER (recent) AS low_52wk,
       (avg(volume::DOUBLE) FILTER (recent))::FLOAT AS volume_52wk_avg
FROM (SELECT symbol, arg_max(description, job_run_id) AS description FROM run_listings GROUP BY symbol)
LEFT JOIN (SELECT symbol, arg_max(name, step) AS name
           FROM profile_versions WHERE step > 0 GROUP BY symbol) USING (symbol)
LEFT JOIN loaded USING (symbol)
GROUP BY symbol, description, name
