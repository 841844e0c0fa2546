-- The runs found in the raw tables.
SELECT job_run_id FROM raw_listings UNION SELECT job_run_id FROM raw_profiles UNION SELECT job_run_id FROM raw_candles
