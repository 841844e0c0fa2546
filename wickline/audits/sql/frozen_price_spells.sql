SELECT symbol, min(ts) AS start_ts, max(ts) AS end_ts, close, count(*) AS candles,
       count(*) FILTER (volume > 0) AS traded_candles
FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts)
              - row_number() OVER (PARTITION BY symbol, close ORDER BY ts) AS spell
    FROM stage_candles WHERE close IS NOT NULL
)
GROUP BY symbol, close, spell HAVING count(*) >= 5
