-- uses: listing_entries
WITH listed AS (
    SELECT symbol, last(display_symbol ORDER BY job_run_id, entry_id) AS display_symbol,
           last(description ORDER BY job_run_id, entry_id) AS description,
           count(DISTINCT job_run_id) AS runs_listed, max(fetched_at) AS last_listed_at
    FROM listing_entries WHERE symbol <> '' GROUP BY symbol
)
SELECT * FROM listed
UNION ALL SELECT symbol, display_symbol, description, 0, NULL FROM stage_stocks ANTI JOIN listed USING (symbol)
