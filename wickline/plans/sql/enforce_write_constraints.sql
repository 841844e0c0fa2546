WITH updates AS (
    SELECT DISTINCT * FROM candle_updates
), deliveries AS (
    SELECT job_run_id, symbol,
           CASE WHEN bool_or(symbol IS NULL OR ts IS NULL) THEN 'null_key'
                WHEN symbol NOT IN (SELECT symbol FROM stage_stocks) THEN 'unknown_symbol'
                WHEN NOT coalesce(job_run_id IN (SELECT id FROM job_runs), false) THEN 'unknown_run' END AS violation,
           count(*) AS rows_offered
    FROM updates GROUP BY job_run_id, symbol
), versions AS (
    SELECT *, lag(fields) OVER (PARTITION BY symbol, ts ORDER BY offered, job_run_id, update_id) AS standing
    FROM (
        SELECT symbol, ts, true AS offered, job_run_id, update_id, [open, high, low, close, volume] AS fields
        FROM updates JOIN deliveries USING (job_run_id, symbol) WHERE violation IS NULL
        UNION ALL SELECT symbol, ts, false, NULL, NULL, [open, high, low, close, volume] FROM stage_candles
    )
), effects AS (
    SELECT job_run_id, symbol, count(*) FILTER (standing IS NULL) AS inserts,
           count(standing) FILTER (fields IS DISTINCT FROM standing) AS changes
    FROM versions WHERE offered GROUP BY job_run_id, symbol
)
SELECT deliveries.*, coalesce(inserts, 0) AS inserted, coalesce(changes, 0) AS updated,
       (coalesce(kept, 0) + sum(inserted) OVER (PARTITION BY symbol ORDER BY job_run_id))::BIGINT AS candles_after
FROM deliveries LEFT JOIN effects USING (job_run_id, symbol)
LEFT JOIN (SELECT symbol, count(*) AS kept FROM stage_candles GROUP BY symbol) USING (symbol)
