SELECT table_name, symbol, ts, id AS job_run_id, staged.modified,
       staged.job_run_id IS NOT NULL AND id IS NULL AS detached
FROM (
    SELECT 'stage_candles' AS table_name, symbol, ts, job_run_id, modified FROM stage_candles
    UNION ALL SELECT 'stage_stocks', symbol, NULL, job_run_id, modified FROM stage_stocks
    UNION ALL SELECT 'stage_profiles', symbol, NULL, job_run_id, modified FROM stage_profiles
) staged
LEFT JOIN job_runs ON id = staged.job_run_id AND created >= TIMESTAMPTZ '2022-01-01 00:00:00+00'
