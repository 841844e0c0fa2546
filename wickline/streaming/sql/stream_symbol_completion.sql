SELECT *,
       CASE WHEN candles_at IS NULL AND profile_at IS NULL THEN 'failed' WHEN candles_at IS NULL THEN 'profile_only'
            WHEN profile_at IS NULL THEN 'candles_only' ELSE 'complete' END AS state,
       CASE WHEN state = 'complete' THEN greatest(candles_at, profile_at) END AS completed_at
FROM (SELECT job_run_id, symbol, min(fetched_at) FILTER (http_status = 200) AS candles_at FROM raw_candles GROUP BY ALL)
FULL JOIN (SELECT job_run_id, symbol, min(fetched_at) FILTER (http_status = 200) AS profile_at
           FROM raw_profiles GROUP BY ALL)
USING (job_run_id, symbol)
