WITH documents AS (
    SELECT 'stage_stocks' AS table_name, to_json(stage_stocks) AS doc FROM stage_stocks
    UNION ALL SELECT 'stage_profiles', to_json(stage_profiles) FROM stage_profiles
    UNION ALL SELECT 'stage_candles', to_json(stage_candles) FROM stage_candles
    UNION ALL SELECT 'candle_updates', to_json(candle_updates) FROM candle_updates
), cells AS (
    SELECT table_name, column_name, data_type, doc ->> column_name AS cell, doc
    FROM information_schema.columns LEFT JOIN documents USING (table_name)
    WHERE table_name IN ('stage_stocks', 'stage_profiles', 'stage_candles', 'candle_updates')
)
SELECT table_name, column_name, count(doc) AS row_count, count(doc) - count(cell) AS null_count,
       count(*) FILTER (cell = '' OR data_type = 'FLOAT' AND try_cast(cell AS DOUBLE) = 0) AS default_count,
       column_name NOT IN ('job_run_id', 'ipo', 'open', 'high', 'low', 'close', 'volume') AS required,
       NOT (required AND null_count > 0) AS passed
FROM cells GROUP BY table_name, column_name
