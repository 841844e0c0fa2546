SELECT kind, to_timestamp(floor(epoch(fetched_at) / 900) * 900) AS window_start, count(*) AS responses,
       count(*) FILTER (http_status = 200) AS answered,
       count(*) FILTER (http_status = 429) AS throttled,
       count(*) FILTER (http_status IS NULL) AS silent,
       count(*) FILTER (http_status NOT IN (200, 429)) AS failed
FROM (
    SELECT 'candles' AS kind, response_id, fetched_at, http_status FROM raw_candles
    UNION SELECT 'company_profiles', response_id, fetched_at, http_status FROM raw_profiles
)
GROUP BY ALL
