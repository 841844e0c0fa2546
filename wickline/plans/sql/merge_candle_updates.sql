-- uses: known_updates
WITH batch AS (
    SELECT * FROM known_updates QUALIFY update_id = max(update_id) OVER (PARTITION BY symbol, ts)
), written AS (
    SELECT symbol, ts, batch.job_run_id, batch.open, batch.high, batch.low, batch.close, batch.volume,
           coalesce(kept.created, TIMESTAMPTZ '2024-03-25 00:00:00+00') AS created,
           TIMESTAMPTZ '2024-03-25 00:00:00+00' AS modified,
           CASE WHEN kept.created IS NULL THEN 'insert' ELSE 'update' END AS action
    FROM batch LEFT JOIN stage_candles kept USING (symbol, ts)
    WHERE kept.created IS NULL
       OR [batch.open, batch.high, batch.low, batch.close, batch.volume]
          IS DISTINCT FROM [kept.open, kept.high, kept.low, kept.close, kept.volume]
)
SELECT * FROM written
UNION ALL
SELECT kept.*, CASE WHEN update_id IS NULL THEN 'keep' ELSE 'noop' END
FROM stage_candles kept ANTI JOIN written USING (symbol, ts) LEFT JOIN batch USING (symbol, ts)
