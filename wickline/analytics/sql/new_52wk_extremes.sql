WITH judged AS (
    SELECT *, max(high) FILTER (high > 0) OVER earlier AS top, min(low) FILTER (low > 0) OVER earlier AS bottom
    FROM stage_candles
    WINDOW earlier AS (PARTITION BY symbol ORDER BY epoch(ts) RANGE BETWEEN 364 * 86400 PRECEDING AND 1 PRECEDING)
    QUALIFY epoch(ts) >= min(epoch(ts)) OVER (PARTITION BY symbol) + 364 * 86400
)
SELECT symbol, ts, 'high' AS side, high AS price, top AS previous_extreme FROM judged WHERE high > top
UNION ALL
SELECT symbol, ts, 'low', low, bottom FROM judged WHERE low > 0 AND low < bottom
