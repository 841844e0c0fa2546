-- uses: daily_closes
WITH prices AS (
    SELECT symbol, year(ipo)::INT AS ipo_year, weeks, arg_min(close, day)::DOUBLE AS price
    FROM (SELECT symbol, ipo, unnest([0, 4, 13, 26, 52]) AS weeks FROM stage_profiles)
    JOIN daily_closes USING (symbol)
    WHERE day - ipo BETWEEN 7 * weeks AND 7 * weeks + 7
    GROUP BY ALL
), gains AS (
    SELECT later.ipo_year, later.weeks, later.price / opening.price - 1 AS gain
    FROM prices later JOIN prices opening USING (symbol)
    WHERE opening.weeks = 0 AND later.weeks > 0
)
SELECT ipo_year, weeks, count(*) AS companies, count(*) FILTER (gain > 0) AS gainers, median(gain) AS median_return
FROM gains GROUP BY ALL
