-- uses: daily_closes
SELECT day, side,
       (row_number() OVER (PARTITION BY day, side ORDER BY abs(day_return) DESC, symbol))::INT AS place,
       symbol, description, close, day_return
FROM (
    SELECT *, growth - 1 AS day_return, CASE WHEN growth > 1 THEN 'gainer' ELSE 'loser' END AS side
    FROM daily_closes WHERE growth <> 1
) LEFT JOIN stage_stocks USING (symbol)
QUALIFY place <= 10
