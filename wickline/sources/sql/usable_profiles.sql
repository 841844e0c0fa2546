-- Each answered, well-formed profile response once, typed.
WITH parsed AS (
    SELECT DISTINCT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc
    FROM raw_profiles WHERE http_status = 200
)
SELECT response_id, job_run_id, symbol, fetched_at, payload,
       coalesce(doc ->> 'country', '') AS country,
       coalesce(doc ->> 'currency', '') AS currency,
       coalesce(doc ->> 'exchange', '') AS exchange,
       coalesce(doc ->> 'name', '') AS name,
       coalesce(doc ->> 'ticker', '') AS ticker,
       CASE WHEN regexp_full_match(doc ->> 'ipo', '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND (doc ->> 'ipo') >= '0001'
            THEN try_cast(doc ->> 'ipo' AS DATE) END AS ipo,
       coalesce(try_cast(doc ->> 'marketCapitalization' AS FLOAT), 0) AS market_capitalization,
       coalesce(try_cast(doc ->> 'shareOutstanding' AS FLOAT), 0) AS shares_outstanding,
       coalesce(doc ->> 'logo', '') AS logo,
       coalesce(doc ->> 'phone', '') AS phone,
       coalesce(doc ->> 'weburl', '') AS web_url,
       coalesce(doc ->> 'industry', '') AS industry,
       coalesce(doc ->> 'ipo', '') <> '' AND ipo IS NULL AS ipo_unreadable
FROM parsed
WHERE json_type(doc) = 'OBJECT'
  AND list_has_all(['VARCHAR', 'NULL'], json_type(doc, [
      '$.country', '$.currency', '$.exchange', '$.name', '$.ticker', '$.ipo',
      '$.logo', '$.phone', '$.weburl', '$.industry']))
  AND list_has_all(['DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'],
                   json_type(doc, ['$.marketCapitalization', '$.shareOutstanding']))
