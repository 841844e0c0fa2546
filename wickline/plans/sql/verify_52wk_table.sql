-- uses: legacy_52wk_pairs
SELECT symbol, ts, problem, if(problem = 'stale', differing, NULL) AS stale_columns,
       f.high_52wk, f.low_52wk, f.volume_52wk_avg, f.timestamp_52wk_count
FROM legacy_52wk_pairs WHERE problem IS NOT NULL
