WITH RECURSIVE resolved AS (
    SELECT symbol, symbol AS main_symbol, 0 AS hops FROM stage_profiles
    WHERE ticker IN ('', symbol) OR ticker NOT IN (SELECT symbol FROM stage_profiles)
    UNION ALL
    SELECT child.symbol, main_symbol, hops + 1
    FROM resolved JOIN stage_profiles child ON child.ticker = resolved.symbol
    WHERE child.ticker NOT IN ('', child.symbol)
)
SELECT symbol, main_symbol, hops, hops IS NULL AS looped FROM stage_profiles LEFT JOIN resolved USING (symbol)
