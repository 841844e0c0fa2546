-- The stored candles (step 0) and each offer after them, with whether it changed the row.
-- uses: run_listings, unfold_candle_payloads
SELECT *, [open, high, low, close, volume]
           IS DISTINCT FROM lag([open, high, low, close, volume]) OVER history AS changes,
       first(created) OVER history AS first_created
FROM (
    SELECT *, 0 AS step FROM stage_candles
    UNION ALL BY NAME
    SELECT * EXCLUDE (response_id, pos, is_last), row_number() OVER (ORDER BY job_run_id, response_id, pos) AS step,
           TIMESTAMPTZ '2024-03-25 00:00:00+00' AS created, created AS modified
    FROM unfold_candle_payloads SEMI JOIN run_listings USING (job_run_id, symbol)
)
WINDOW history AS (PARTITION BY symbol, ts ORDER BY step)
