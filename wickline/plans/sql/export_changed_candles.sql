SELECT * EXCLUDE (job_run_id),
       CASE WHEN created > TIMESTAMPTZ '2024-02-11 03:00:00+00' THEN 'insert' ELSE 'update' END AS change
FROM stage_candles WHERE modified > TIMESTAMPTZ '2024-02-11 03:00:00+00'
