SELECT symbol, max(ts) AS latest_ts
FROM stage_candles WHERE job_run_id IN (SELECT id FROM job_runs WHERE success)
GROUP BY symbol
