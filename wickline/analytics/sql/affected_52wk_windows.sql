SELECT *, after_change AND NOT before_change AS missed
FROM (
    SELECT symbol, ts, changed,
           bool_or(changed) OVER (history RANGE BETWEEN CURRENT ROW AND 364 * 86400 FOLLOWING) AS before_change,
           bool_or(changed) OVER (history RANGE 364 * 86400 PRECEDING) AS after_change
    FROM (SELECT *, coalesce(job_run_id = max(job_run_id) OVER (), false) AS changed FROM stage_candles)
    WINDOW history AS (PARTITION BY symbol ORDER BY epoch(ts))
)
WHERE before_change OR after_change
