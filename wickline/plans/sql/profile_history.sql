-- uses: usable_profiles
WITH starts AS (
    SELECT *, row(name, exchange, industry, shares_outstanding) AS tracked FROM usable_profiles
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY symbol ORDER BY job_run_id, response_id)
)
SELECT symbol, (row_number() OVER history)::INT AS version, job_run_id, name, exchange, industry, shares_outstanding,
       fetched_at AS valid_from, lead(fetched_at) OVER history AS valid_to
FROM starts
WINDOW history AS (PARTITION BY symbol ORDER BY job_run_id, response_id)
