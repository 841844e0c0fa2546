-- Each update of a known stock once.
SELECT DISTINCT * FROM candle_updates WHERE ts IS NOT NULL AND symbol IN (SELECT symbol FROM stage_stocks)
