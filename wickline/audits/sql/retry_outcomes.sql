WITH tried AS (
    SELECT 'candles' AS kind, response_id, job_run_id, symbol, fetched_at, http_status FROM raw_candles
    UNION SELECT 'company_profiles', response_id, job_run_id, symbol, fetched_at, http_status FROM raw_profiles
),
requested AS (
    SELECT job_run_id, kind, symbol, list(epoch_us(fetched_at) // 1000000 ORDER BY response_id) AS seconds,
           list_position(list(http_status ORDER BY response_id), 200) AS answer
    FROM tried GROUP BY ALL
)
SELECT job_run_id, kind, count(*) AS symbols, sum(len(seconds))::BIGINT AS attempts,
       count(*) FILTER (answer = 1) AS at_once, count(*) FILTER (answer > 1) AS after_retry,
       count(*) FILTER (answer IS NULL) AS never, max(seconds[answer] - seconds[1]) AS longest_wait
FROM requested GROUP BY ALL
