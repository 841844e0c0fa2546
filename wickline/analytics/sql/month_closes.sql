-- Each symbol's last daily close of a month, the highest of that month and the highest of the 52 weeks up to it.
-- uses: daily_closes
SELECT symbol, date_trunc('month', day)::DATE AS month, arg_max(close, day) AS close,
       max(close) AS month_high, arg_max(top_close, day) AS top_close
FROM (
    SELECT *, max(close) OVER (PARTITION BY symbol ORDER BY day RANGE INTERVAL 364 DAYS PRECEDING) AS top_close
    FROM daily_closes
)
GROUP BY ALL
