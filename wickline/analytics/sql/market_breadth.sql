-- uses: daily_closes
SELECT *, (sum(advancers - decliners) OVER (ORDER BY day))::BIGINT AS advance_line
FROM (
    SELECT day, count(*) AS symbols,
           count(*) FILTER (close > previous_close) AS advancers,
           count(*) FILTER (close < previous_close) AS decliners,
           count(*) FILTER (close = previous_close) AS unchanged,
           count(*) FILTER (close > top) AS new_highs,
           count(*) FILTER (close < bottom) AS new_lows
    FROM (
        SELECT *, max(close) OVER earlier AS top, min(close) OVER earlier AS bottom
        FROM daily_closes
        WINDOW earlier AS (
            PARTITION BY symbol ORDER BY day RANGE BETWEEN INTERVAL 364 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
    )
    GROUP BY day
)
