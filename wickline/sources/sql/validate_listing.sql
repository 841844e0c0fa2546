-- uses: listing_entries
SELECT entry_id, job_run_id, symbol, display_symbol, description,
       CASE WHEN symbol IS NULL THEN 'malformed'
            WHEN symbol = '' THEN 'symbol_missing'
            WHEN entry_id < max(entry_id) OVER (PARTITION BY job_run_id, symbol) THEN 'superseded'
            ELSE 'valid' END AS verdict
FROM listing_entries
