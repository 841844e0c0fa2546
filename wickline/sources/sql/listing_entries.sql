-- Each listing entry once, with its texts; they are null if the payload is malformed.
WITH parsed AS (
    SELECT DISTINCT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc FROM raw_listings
), checked AS (
    SELECT * REPLACE (
        CASE WHEN json_type(doc) = 'OBJECT'
              AND list_has_all(['VARCHAR', 'NULL'], json_type(doc, ['$.symbol', '$.displaySymbol', '$.description']))
             THEN doc END AS doc)
    FROM parsed
)
SELECT entry_id, job_run_id, fetched_at, payload,
       CASE WHEN doc IS NOT NULL THEN coalesce(doc ->> 'symbol', '') END AS symbol,
       CASE WHEN doc IS NOT NULL THEN coalesce(doc ->> 'displaySymbol', '') END AS display_symbol,
       CASE WHEN doc IS NOT NULL THEN coalesce(doc ->> 'description', '') END AS description
FROM checked
