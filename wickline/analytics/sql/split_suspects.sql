-- uses: daily_closes
SELECT symbol, day, previous_close, close, previous_close::DOUBLE / close::DOUBLE AS ratio, factor
FROM (SELECT *, unnest([2, 3, 4, 5, 10, 1 / 2, 1 / 3, 1 / 4, 1 / 5, 1 / 10]) AS factor FROM daily_closes)
WHERE abs(ratio / factor - 1) < 0.1
