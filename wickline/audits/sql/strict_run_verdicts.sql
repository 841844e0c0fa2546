-- uses: validate_listing, ragged_payloads
SELECT *, CASE WHEN duplicate_symbols > 0 THEN 'stocks' WHEN ragged_responses > 0 THEN 'candles' END AS failed_step,
       failed_step IS NULL AS success
FROM (
    SELECT job_run_id,
           (SELECT count(DISTINCT symbol) FROM validate_listing
            WHERE job_run_id = run.job_run_id AND verdict = 'superseded') AS duplicate_symbols,
           (SELECT count(*) FROM ragged_payloads WHERE job_run_id = run.job_run_id) AS ragged_responses
    FROM (SELECT job_run_id FROM raw_listings UNION SELECT job_run_id FROM raw_candles) run
)
