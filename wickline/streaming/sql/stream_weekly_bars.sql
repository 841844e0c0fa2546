SELECT symbol, date_trunc('week', timezone('UTC', ts))::DATE AS week_start,
       arg_min(open, ts) AS open, max(high) AS high, min(low) AS low, arg_max(close, ts) AS close,
       sum(volume::DOUBLE) AS volume, count(*) AS candles
FROM (
    SELECT * FROM candle_updates WHERE ts IS NOT NULL AND symbol <> ''
    QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY update_id DESC) = 1
)
GROUP BY ALL
