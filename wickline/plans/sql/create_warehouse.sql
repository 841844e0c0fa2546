SELECT 'stocks' AS view_name, 'symbol,display_symbol,description,created,modified' AS column_names,
       count(*) AS row_count, count(DISTINCT symbol) AS symbols, max(modified) AS last_modified
FROM stage_stocks
UNION ALL
SELECT 'company_profiles',
       'symbol,country,currency,exchange,name,ticker,ipo,market_capitalization,shares_outstanding,'
       || 'logo,phone,web_url,industry,created,modified',
       count(*), count(DISTINCT symbol), max(modified)
FROM stage_profiles
UNION ALL
SELECT 'candles', 'symbol,ts,open,high,low,close,volume,created,modified',
       count(*), count(DISTINCT symbol), max(modified)
FROM stage_candles
UNION ALL
SELECT 'candles_52wk',
       'symbol,ts,high_52wk,low_52wk,volume_52wk_avg,open,high,low,close,volume,created,modified,timestamp_52wk_count',
       count(*), count(DISTINCT symbol), max(modified)
FROM stage_candles
