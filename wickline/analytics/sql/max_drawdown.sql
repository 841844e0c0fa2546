WITH priced AS (
    SELECT symbol, ts, close, max(close) OVER (PARTITION BY symbol ORDER BY ts) AS peak,
           1 - close::DOUBLE / peak::DOUBLE AS fall
    FROM stage_candles WHERE close > 0
), troughs AS (
    SELECT * FROM priced QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fall DESC, ts) = 1
)
SELECT symbol, trough.fall AS drawdown,
       max(other.ts) FILTER (other.ts <= trough.ts AND other.close = trough.peak) AS peak_ts,
       trough.peak AS peak_close, trough.ts AS trough_ts, trough.close AS trough_close,
       min(other.ts) FILTER (trough.fall > 0 AND other.ts > trough.ts AND other.close >= trough.peak) AS recovery_ts
FROM troughs trough JOIN priced other USING (symbol)
GROUP BY ALL
