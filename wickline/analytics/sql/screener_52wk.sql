-- uses: candles_52wk
WITH latest AS (
    SELECT *, CASE WHEN high_52wk > 0 THEN close::DOUBLE / high_52wk::DOUBLE - 1 END AS off_high
    FROM candles_52wk WHERE close > 0
    QUALIFY ts = max(ts) OVER (PARTITION BY symbol)
)
SELECT symbol, description, name, industry, market_capitalization, ts, close,
       high_52wk, low_52wk, volume_52wk_avg, off_high,
       CASE WHEN industry <> '' AND off_high IS NOT NULL
            THEN rank() OVER (PARTITION BY industry ORDER BY off_high DESC NULLS LAST) END::INT AS industry_rank
FROM latest JOIN stage_stocks USING (symbol) LEFT JOIN stage_profiles USING (symbol)
