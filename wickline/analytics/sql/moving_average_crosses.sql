-- uses: daily_closes
WITH averaged AS (
    SELECT symbol, day, close,
           avg(close::DOUBLE) OVER (history ROWS 49 PRECEDING) AS mean_50,
           avg(close::DOUBLE) OVER (history ROWS 199 PRECEDING) AS mean_200
    FROM daily_closes
    WINDOW history AS (PARTITION BY symbol ORDER BY day)
    QUALIFY row_number() OVER history >= 200
)
SELECT symbol, day, CASE WHEN mean_50 > mean_200 * 1.000000001 THEN 'up' ELSE 'down' END AS direction,
       close, mean_50, mean_200
FROM averaged
QUALIFY direction <> lag(direction) OVER (PARTITION BY symbol ORDER BY day)
