-- uses: known_updates
WITH versions AS (
    SELECT *, lag(fields) OVER (PARTITION BY symbol, ts ORDER BY offered, job_run_id, update_id) AS standing
    FROM (
        SELECT symbol, ts, true AS offered, job_run_id, update_id, [open, high, low, close, volume] AS fields
        FROM known_updates
        UNION ALL SELECT symbol, ts, false, NULL, NULL, [open, high, low, close, volume] FROM stage_candles
    )
)
SELECT job_run_id, symbol, count(*) AS rows_staged, count(*) FILTER (fields IS DISTINCT FROM standing) AS rows_modified,
       count(*) FILTER (standing IS NULL) AS inserted, rows_modified - inserted AS updated,
       rows_staged - rows_modified AS unchanged
FROM versions WHERE offered GROUP BY job_run_id, symbol
