-- uses: month_closes
WITH placed AS (
    SELECT own.month, own.close::DOUBLE / own.top_close::DOUBLE AS nearness,
           later.close::DOUBLE / own.close::DOUBLE - 1 AS next_return,
           row_number() OVER (PARTITION BY own.month ORDER BY nearness, own.symbol) - 1 AS place,
           count(*) OVER (PARTITION BY own.month) AS members
    FROM month_closes own
    LEFT JOIN month_closes later ON later.symbol = own.symbol AND later.month = own.month + INTERVAL 1 MONTH
)
SELECT month, (10 * place // members + 1)::INT AS decile, count(*) AS symbols, avg(nearness) AS mean_nearness,
       count(next_return) AS followed, avg(next_return) AS mean_next_return
FROM placed GROUP BY ALL
