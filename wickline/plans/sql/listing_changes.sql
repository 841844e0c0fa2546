-- uses: run_listings
WITH numbered AS (SELECT *, dense_rank() OVER (ORDER BY job_run_id) AS turn FROM run_listings),
compared AS (
    SELECT coalesce(later.turn, earlier.turn + 1) AS turn, coalesce(later.symbol, earlier.symbol) AS symbol,
           CASE WHEN earlier.symbol IS NULL THEN 'added' WHEN later.symbol IS NULL THEN 'removed'
                ELSE 'changed' END AS change,
           earlier.display_symbol AS old_display_symbol, later.display_symbol AS new_display_symbol,
           earlier.description AS old_description, later.description AS new_description
    FROM numbered earlier FULL JOIN numbered later ON later.symbol = earlier.symbol AND later.turn = earlier.turn + 1
)
SELECT job_run_id, compared.* EXCLUDE (turn)
FROM compared JOIN (SELECT DISTINCT turn, job_run_id FROM numbered WHERE turn > 1) USING (turn)
WHERE old_display_symbol IS DISTINCT FROM new_display_symbol OR old_description IS DISTINCT FROM new_description
