-- The last positive close of each symbol and UTC date, with the one before it.
SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY day) AS previous_close,
       close::DOUBLE / previous_close::DOUBLE AS growth
FROM (
    SELECT symbol, timezone('UTC', ts)::DATE AS day, arg_max(close, ts) AS close
    FROM stage_candles WHERE close > 0 GROUP BY ALL
)
