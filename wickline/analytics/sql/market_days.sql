-- The UTC dates on which at least two symbols have a candle.
SELECT day, row_number() OVER (ORDER BY day) AS number
FROM (SELECT timezone('UTC', ts)::DATE AS day FROM stage_candles GROUP BY ALL HAVING count(DISTINCT symbol) >= 2)
