-- uses: daily_closes
WITH liquid AS (
    SELECT symbol FROM stage_candles WHERE close > 0 AND volume > 0
    GROUP BY symbol ORDER BY sum(close::DOUBLE * volume::DOUBLE) DESC, symbol LIMIT 500
), moves AS (
    SELECT symbol, day, ln(growth) AS move FROM daily_closes JOIN liquid USING (symbol) WHERE growth IS NOT NULL
)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*)::INT AS days, covar_samp(a.move, b.move) AS covariance,
       CASE WHEN min(a.move) < max(a.move) AND min(b.move) < max(b.move) THEN corr(a.move, b.move) END AS correlation
FROM moves a JOIN moves b ON a.day = b.day AND a.symbol < b.symbol
GROUP BY a.symbol, b.symbol HAVING count(*) >= 60
