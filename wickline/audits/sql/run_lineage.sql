WITH runs AS (
    SELECT job_runs.id, name, CASE success WHEN true THEN 'succeeded' WHEN false THEN 'failed' ELSE 'open' END AS state
    FROM job_runs LEFT JOIN job_definitions ON job_definition_id = job_definitions.id
    UNION ALL SELECT NULL, NULL, 'detached'
), staged AS (
    SELECT * REPLACE ((SELECT id FROM job_runs WHERE id = job_run_id) AS job_run_id)
    FROM (
        SELECT 'candle' AS kind, job_run_id, symbol, ts, modified > created AS corrected FROM stage_candles
        UNION ALL SELECT 'stock', job_run_id, NULL, NULL, NULL FROM stage_stocks
        UNION ALL SELECT 'profile', job_run_id, NULL, NULL, NULL FROM stage_profiles
    )
)
SELECT id AS job_run_id, name AS job_name, state,
       count(*) FILTER (kind = 'stock') AS stocks, count(*) FILTER (kind = 'profile') AS profiles,
       count(*) FILTER (kind = 'candle') AS candles, count(*) FILTER (staged.corrected) AS corrected,
       count(DISTINCT symbol) AS symbols, min(ts) AS first_ts, max(ts) AS last_ts
FROM runs LEFT JOIN staged ON id IS NOT DISTINCT FROM staged.job_run_id
GROUP BY id, name, state
