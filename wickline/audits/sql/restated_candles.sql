-- uses: unfold_candle_payloads
WITH fresh AS (
    SELECT * FROM unfold_candle_payloads
    QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY job_run_id DESC, response_id DESC, pos DESC) = 1
)
SELECT * FROM (
    SELECT symbol, ts, unnest(['open', 'high', 'low', 'close', 'volume']) AS field,
           unnest([kept.open, kept.high, kept.low, kept.close, kept.volume]) AS stored_value,
           unnest([fresh.open, fresh.high, fresh.low, fresh.close, fresh.volume]) AS new_value, response_id
    FROM fresh JOIN stage_candles kept USING (symbol, ts)
)
WHERE stored_value IS DISTINCT FROM new_value
