-- The last valid entry of each run and symbol.
-- uses: listing_entries
SELECT * FROM listing_entries
WHERE symbol <> ''
QUALIFY entry_id = max(entry_id) OVER (PARTITION BY job_run_id, symbol)
