SELECT symbol, ts,
       top.price AS high_52wk, top.ts AS high_ts,
       (timezone('UTC', ts)::DATE - timezone('UTC', top.ts)::DATE)::INT AS days_since_high,
       -bottom.price AS low_52wk, bottom.ts AS low_ts,
       (timezone('UTC', ts)::DATE - timezone('UTC', bottom.ts)::DATE)::INT AS days_since_low
FROM (
    SELECT symbol, ts,
           max({'price': high, 'ts': ts}) FILTER (high IS NOT NULL) OVER year AS top,
           max({'price': -low, 'ts': ts}) FILTER (low IS NOT NULL) OVER year AS bottom
    FROM stage_candles
    WINDOW year AS (PARTITION BY symbol ORDER BY epoch(ts) RANGE 364 * 86400 PRECEDING)
)
