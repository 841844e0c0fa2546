-- uses: high_water_marks
SELECT symbol, 'D' AS resolution, latest_ts,
       least(since, until) AS from_epoch, greatest(since, until) AS to_epoch, until < since AS swapped
FROM (
    SELECT *, coalesce(epoch(latest_ts)::BIGINT + 1, -62135596799) AS since,
           epoch(TIMESTAMP '2024-02-22 06:00:00')::BIGINT AS until
    FROM stage_stocks LEFT JOIN high_water_marks USING (symbol)
)
