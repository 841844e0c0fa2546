WITH priced AS (SELECT symbol, ts, epoch(ts) AS second, close FROM stage_candles WHERE close > 0),
matched AS (
    SELECT own.*,
           CASE WHEN base.second >= own.second - 378 * 86400 THEN {'ts': base.ts, 'close': base.close} END AS found
    FROM priced own ASOF LEFT JOIN priced base ON own.symbol = base.symbol AND own.second - 364 * 86400 >= base.second
)
SELECT symbol, ts, close, found.ts AS base_ts, found.close AS base_close,
       close::DOUBLE / found.close::DOUBLE - 1 AS return_52wk
FROM matched
