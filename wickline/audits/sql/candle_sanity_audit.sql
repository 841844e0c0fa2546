SELECT symbol, ts, rule, job_run_id
FROM (
    SELECT *, 'missing_value' AS rule FROM stage_candles
    WHERE open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL
    UNION ALL SELECT *, 'price_not_positive' FROM stage_candles WHERE open <= 0 OR high <= 0 OR low <= 0 OR close <= 0
    UNION ALL SELECT *, 'negative_volume' FROM stage_candles WHERE volume < 0
    UNION ALL SELECT *, 'high_below_low' FROM stage_candles WHERE high < low
    UNION ALL SELECT *, 'outside_range' FROM stage_candles
    WHERE high >= low AND (open > high OR open < low OR close > high OR close < low)
    UNION ALL SELECT *, 'spike' FROM stage_candles WHERE close > 0
    WINDOW history AS (PARTITION BY symbol ORDER BY ts)
    QUALIFY close::DOUBLE > 5 * lag(close::DOUBLE) OVER history AND close::DOUBLE > 5 * lead(close::DOUBLE) OVER history
)
