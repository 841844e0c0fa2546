-- uses: legacy_52wk_pairs
SELECT symbol, ts, (SELECT coalesce(max(id), 0) + 1 FROM job_runs) AS job_run_id,
       f.open, f.high, f.low, f.close, f.volume, f.high_52wk, f.low_52wk, f.volume_52wk_avg, f.timestamp_52wk_count,
       if(problem = 'missing', f.created, s.created) AS created, f.modified,
       if(problem = 'missing', 'insert', 'update') AS action
FROM legacy_52wk_pairs WHERE problem IN ('missing', 'stale')
UNION ALL BY NAME
SELECT s.*, if(problem = 'orphan', 'delete', 'noop') AS action
FROM legacy_52wk_pairs WHERE problem IS NULL OR problem = 'orphan'
