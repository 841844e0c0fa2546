-- uses: input_runs, run_listings, usable_candle_responses, usable_profiles
WITH facts AS (
    SELECT job_run_id, unnest(['candles', 'company_profiles']) AS kind, NULL AS symbol, 'run' AS fact FROM input_runs
    UNION ALL SELECT job_run_id, unnest(['candles', 'company_profiles']), symbol, 'listed' FROM run_listings
    UNION ALL SELECT job_run_id, 'candles', symbol, 'asked' FROM raw_candles
    UNION ALL SELECT job_run_id, 'candles', symbol, 'usable' FROM usable_candle_responses
    UNION ALL SELECT job_run_id, 'company_profiles', symbol, 'asked' FROM raw_profiles
    UNION ALL SELECT job_run_id, 'company_profiles', symbol, 'usable' FROM usable_profiles
), symbols AS (
    SELECT job_run_id, kind, symbol,
           bool_or(fact = 'listed') AS is_listed, bool_or(fact = 'asked') AS asked, bool_or(fact = 'usable') AS usable
    FROM facts GROUP BY ALL
)
SELECT job_run_id, kind,
       count(*) FILTER (is_listed) AS listed,
       count(*) FILTER (is_listed AND usable) AS loaded,
       count(*) FILTER (is_listed AND asked AND NOT usable) AS failed,
       count(*) FILTER (is_listed AND NOT asked) AS unanswered,
       count(*) FILTER (asked AND NOT is_listed) AS unlisted
FROM symbols GROUP BY ALL
