-- uses: daily_closes
SELECT symbol, day, ln(growth) AS log_return, (count(growth) OVER year)::INT AS returns_52wk,
       CASE WHEN returns_52wk >= 20 THEN stddev_samp(ln(growth)) OVER year * sqrt(252) END AS volatility
FROM daily_closes
WINDOW year AS (PARTITION BY symbol ORDER BY day RANGE INTERVAL 364 DAYS PRECEDING)
