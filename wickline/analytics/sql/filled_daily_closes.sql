-- uses: daily_closes, market_days
WITH wanted AS (
    SELECT symbol, day
    FROM (SELECT symbol, min(day) AS first_day, max(day) AS last_day FROM daily_closes GROUP BY symbol)
    JOIN market_days ON day BETWEEN first_day AND last_day
)
SELECT wanted.symbol, wanted.day, close, known.day AS close_day, known.day < wanted.day AS filled
FROM wanted ASOF JOIN daily_closes known ON wanted.symbol = known.symbol AND wanted.day >= known.day
