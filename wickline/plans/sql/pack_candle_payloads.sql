SELECT symbol, page, min(second) AS from_epoch, max(second) AS to_epoch, list(second ORDER BY ts) AS t,
       list(open ORDER BY ts) AS o, list(high ORDER BY ts) AS h, list(low ORDER BY ts) AS l,
       list(close ORDER BY ts) AS c, list(volume ORDER BY ts) AS v
FROM (
    SELECT *, epoch(ts)::BIGINT AS second,
           ((row_number() OVER (PARTITION BY symbol ORDER BY ts) - 1) // 500)::INT AS page
    FROM stage_candles
)
GROUP BY symbol, page
