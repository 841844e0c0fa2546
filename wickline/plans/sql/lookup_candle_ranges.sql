-- uses: merge_candle_updates
SELECT asked.*, ts, open, high, low, close, volume, modified
FROM (SELECT DISTINCT symbol, from_epoch, to_epoch FROM raw_candles) asked
LEFT JOIN merge_candle_updates kept
    ON kept.symbol = asked.symbol AND epoch(ts) BETWEEN least(from_epoch, to_epoch) AND greatest(from_epoch, to_epoch)
