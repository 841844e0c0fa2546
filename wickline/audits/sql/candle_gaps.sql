-- uses: market_days
WITH present AS (SELECT DISTINCT symbol, timezone('UTC', ts)::DATE AS day FROM stage_candles),
missed AS (
    SELECT symbol, day, number - row_number() OVER (PARTITION BY symbol ORDER BY day) AS gap
    FROM (SELECT symbol, min(day) AS first_day, max(day) AS last_day FROM present GROUP BY symbol)
    JOIN market_days ON day > first_day AND day < last_day
    ANTI JOIN present USING (symbol, day)
)
SELECT symbol, min(day) AS gap_start, max(day) AS gap_end, count(*)::INT AS missing_days
FROM missed GROUP BY symbol, gap
