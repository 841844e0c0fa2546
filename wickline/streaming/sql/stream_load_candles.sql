-- uses: unfold_candle_payloads
WITH delivered AS (
    SELECT * EXCLUDE (job_run_id, pos, is_last) FROM unfold_candle_payloads SEMI JOIN stage_stocks USING (symbol)
    QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY job_run_id DESC, response_id DESC, pos DESC) = 1
)
SELECT * EXCLUDE (job_run_id, created, modified) FROM stage_candles ANTI JOIN delivered USING (symbol, ts)
UNION ALL BY NAME SELECT * FROM delivered
