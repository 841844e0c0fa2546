-- uses: listing_entries
SELECT table_name, job_run_id, symbol, ts, count(*) AS row_count, count(DISTINCT id) AS versions
FROM (
    SELECT 'candle_updates' AS table_name, NULL AS job_run_id, symbol, ts, update_id AS id
    FROM candle_updates WHERE symbol IS NOT NULL AND ts IS NOT NULL
    UNION ALL SELECT 'raw_candles', job_run_id, symbol, NULL, response_id FROM raw_candles WHERE http_status = 200
    UNION ALL SELECT 'raw_profiles', job_run_id, symbol, NULL, response_id FROM raw_profiles WHERE http_status = 200
    UNION ALL SELECT 'raw_listings', job_run_id, symbol, NULL, entry_id
    FROM raw_listings JOIN listing_entries USING (entry_id, job_run_id) WHERE symbol <> ''
)
GROUP BY ALL HAVING count(*) > 1
