-- The stored stocks (step 0) and each offer after them, with whether it changed the row.
-- uses: run_listings
SELECT *, row(display_symbol, description)
           IS DISTINCT FROM lag(row(display_symbol, description)) OVER history AS changes,
       first(created) OVER history AS first_created
FROM (
    SELECT *, 0 AS step FROM stage_stocks
    UNION ALL BY NAME
    SELECT symbol, job_run_id, display_symbol, description, row_number() OVER (ORDER BY job_run_id) AS step,
           TIMESTAMPTZ '2024-03-25 00:00:00+00' AS created, created AS modified
    FROM run_listings
)
WINDOW history AS (PARTITION BY symbol ORDER BY step)
