WITH children AS (
    SELECT 'stage_profiles' AS child_table, symbol, job_run_id FROM stage_profiles
    UNION ALL SELECT 'stage_candles', symbol, job_run_id FROM stage_candles
    UNION ALL SELECT 'raw_candles', symbol, job_run_id FROM raw_candles
    UNION ALL SELECT 'raw_profiles', symbol, job_run_id FROM raw_profiles
    UNION ALL SELECT 'candle_updates', symbol, job_run_id FROM candle_updates
    UNION ALL SELECT 'stage_stocks', NULL, job_run_id FROM stage_stocks
    UNION ALL SELECT 'raw_listings', NULL, job_run_id FROM raw_listings
)
SELECT *, count(*) AS row_count
FROM (
    SELECT child_table, 'stage_stocks' AS parent_table, symbol AS missing_key
    FROM children ANTI JOIN stage_stocks USING (symbol)
    UNION ALL
    SELECT child_table, 'job_runs', job_run_id::VARCHAR FROM children ANTI JOIN job_runs ON job_run_id = id
    UNION ALL
    SELECT 'job_runs', 'job_definitions', job_definition_id::VARCHAR
    FROM job_runs ANTI JOIN job_definitions ON job_definition_id = job_definitions.id
)
WHERE missing_key IS NOT NULL
GROUP BY ALL
