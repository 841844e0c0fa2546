-- uses: daily_closes
SELECT *, 100 * product(1 + index_return) OVER (PARTITION BY industry ORDER BY day) AS level
FROM (
    SELECT industry, day, count(*) AS members, sum(weight * (growth - 1)) / sum(weight) AS index_return
    FROM (
        SELECT *, shares_outstanding::DOUBLE * previous_close::DOUBLE AS weight
        FROM daily_closes JOIN stage_profiles USING (symbol)
        WHERE industry <> '' AND shares_outstanding > 0 AND abs(growth - 1) < 0.375
    )
    GROUP BY ALL
)
