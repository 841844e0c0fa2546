-- uses: unfold_candle_payloads
WITH fetched AS (
    SELECT symbol, ts, close::DOUBLE AS close, [open, high, low, close, volume] AS bar FROM unfold_candle_payloads
    QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY job_run_id DESC, response_id DESC, pos DESC) = 1
),
fed AS (
    SELECT symbol, ts, close::DOUBLE AS close, [open, high, low, close, volume] AS bar FROM candle_updates
    WHERE symbol <> ''
    QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY update_id DESC) = 1
)
SELECT symbol, count(*) AS shared, count(*) FILTER (fetched.bar IS DISTINCT FROM fed.bar) AS differing,
       max(CASE WHEN fetched.close = fed.close THEN 0
                ELSE abs(fetched.close - fed.close) / greatest(abs(fetched.close), abs(fed.close)) END)
           AS largest_close_gap
FROM fetched JOIN fed USING (symbol, ts) GROUP BY symbol
