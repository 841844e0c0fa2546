-- uses: daily_closes
WITH paired AS (
    SELECT symbol, ln(growth) AS own, median(ln(growth)) OVER (PARTITION BY day) AS market
    FROM daily_closes WHERE growth IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY day) >= 3
)
SELECT symbol, count(*)::INT AS days,
       CASE WHEN min(market) < max(market) THEN regr_slope(own, market) END AS beta,
       CASE WHEN min(market) < max(market) THEN regr_intercept(own, market) END AS alpha,
       CASE WHEN min(market) < max(market) AND min(own) < max(own) THEN corr(own, market) END AS correlation
FROM paired GROUP BY symbol HAVING count(*) >= 60
