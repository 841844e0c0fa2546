-- The stored profiles (step 0) and each offer after them, with whether it changed the row.
-- uses: run_listings, usable_profiles
WITH accepted AS (
    SELECT * FROM usable_profiles SEMI JOIN run_listings USING (job_run_id, symbol)
    QUALIFY response_id = max(response_id) OVER (PARTITION BY job_run_id, symbol)
), versions AS (
    SELECT *, row(country, currency, exchange, name, ticker, ipo, market_capitalization, shares_outstanding,
                  logo, phone, web_url, industry) AS fields
    FROM (
        SELECT *, 0 AS step FROM stage_profiles
        UNION ALL BY NAME
        SELECT * EXCLUDE (response_id, fetched_at, payload, ipo_unreadable),
               row_number() OVER (ORDER BY job_run_id) AS step,
               TIMESTAMPTZ '2024-03-25 00:00:00+00' AS created, created AS modified
        FROM accepted
    )
)
SELECT * EXCLUDE (fields), fields IS DISTINCT FROM lag(fields) OVER history AS changes,
       first(created) OVER history AS first_created
FROM versions
WINDOW history AS (PARTITION BY symbol ORDER BY step)
