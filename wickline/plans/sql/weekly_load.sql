-- uses: input_runs, stock_versions, profile_versions, candle_versions
SELECT job_run_id, target, count(changes) AS rows_staged, count(*) FILTER (changes) AS rows_modified
FROM (
    SELECT job_run_id, 'stocks' AS target, changes FROM stock_versions WHERE step > 0
    UNION ALL SELECT job_run_id, 'company_profiles', changes FROM profile_versions WHERE step > 0
    UNION ALL SELECT job_run_id, 'candles', changes FROM candle_versions WHERE step > 0
    UNION ALL SELECT job_run_id, unnest(['stocks', 'company_profiles', 'candles']), NULL FROM input_runs
)
GROUP BY ALL
