-- uses: input_runs, run_listings, usable_profiles, usable_candle_responses
SELECT * FROM (
    SELECT 'candles' AS source, response_id AS source_id, job_run_id, symbol, from_epoch, to_epoch, payload
    FROM usable_candle_responses
    UNION ALL SELECT 'stocks', entry_id, job_run_id, symbol, NULL, NULL, payload FROM run_listings
    UNION ALL SELECT 'company_profiles', max(response_id), job_run_id, symbol, NULL, NULL, arg_max(payload, response_id)
    FROM usable_profiles GROUP BY job_run_id, symbol
)
WHERE job_run_id = (SELECT max(job_run_id) FROM input_runs)
