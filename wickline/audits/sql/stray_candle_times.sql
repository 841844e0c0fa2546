-- uses: unfold_candle_payloads
WITH stepped AS (
    SELECT *, ts < lag(ts) OVER (PARTITION BY response_id ORDER BY pos) AS steps_back
    FROM unfold_candle_payloads
    JOIN (SELECT DISTINCT response_id, from_epoch, to_epoch FROM raw_candles) USING (response_id)
)
SELECT response_id, job_run_id, symbol, count(*)::INT AS candles,
       (count(*) FILTER (epoch(ts) < from_epoch))::INT AS too_early,
       (count(*) FILTER (epoch(ts) > to_epoch))::INT AS too_late,
       (count(*) FILTER (NOT is_last))::INT AS repeated,
       bool_or(steps_back IS TRUE) AS unordered
FROM stepped GROUP BY response_id, job_run_id, symbol
HAVING too_early > 0 OR too_late > 0 OR repeated > 0 OR unordered
