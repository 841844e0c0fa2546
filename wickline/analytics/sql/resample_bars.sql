SELECT symbol, resolution, date_trunc(unit, timezone('UTC', ts))::DATE AS period_start,
       arg_min(open, ts) AS open, max(high) AS high, min(low) AS low, arg_max(close, ts) AS close,
       sum(volume::DOUBLE) AS volume, count(*) AS candles
FROM (SELECT *, unnest(['D', 'W', 'M']) AS resolution, unnest(['day', 'week', 'month']) AS unit FROM stage_candles)
GROUP BY ALL
