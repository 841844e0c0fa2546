-- uses: usable_profiles
WITH delivered AS (
    SELECT * EXCLUDE (job_run_id, fetched_at, payload, ipo_unreadable)
    FROM usable_profiles SEMI JOIN stage_stocks USING (symbol)
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY job_run_id DESC, response_id DESC) = 1
)
SELECT * EXCLUDE (job_run_id, created, modified) FROM stage_profiles ANTI JOIN delivered USING (symbol)
UNION ALL BY NAME SELECT * FROM delivered
