WITH levels AS (
    SELECT symbol, max(ts) AS stored_until, max(high) FILTER (high > 0) AS top, min(low) FILTER (low > 0) AS bottom
    FROM (SELECT * FROM stage_candles QUALIFY epoch(ts) >= max(epoch(ts)) OVER (PARTITION BY symbol) - 364 * 86400)
    GROUP BY symbol
), judged AS (
    SELECT * FROM candle_updates JOIN levels USING (symbol) WHERE ts > stored_until
)
SELECT update_id, 'high' AS side, symbol, ts, high AS price, top AS level FROM judged WHERE high > top
UNION
SELECT update_id, 'low', symbol, ts, low, bottom FROM judged WHERE low > 0 AND low < bottom
