-- Each answered, well-formed candle response once, with its arrays; an absent array is empty.
WITH parsed AS (
    SELECT DISTINCT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc
    FROM raw_candles WHERE http_status = 200
)
SELECT * EXCLUDE (doc),
       try_cast(doc ->> '$.t[*]' AS BIGINT[]) AS t,
       try_cast(doc ->> '$.o[*]' AS FLOAT[]) AS o,
       try_cast(doc ->> '$.h[*]' AS FLOAT[]) AS h,
       try_cast(doc ->> '$.l[*]' AS FLOAT[]) AS l,
       try_cast(doc ->> '$.c[*]' AS FLOAT[]) AS c,
       try_cast(doc ->> '$.v[*]' AS FLOAT[]) AS v
FROM parsed
WHERE json_type(doc) = 'OBJECT'
  AND list_has_all(['VARCHAR', 'NULL'], json_type(doc, ['$.s']))
  AND list_has_all(['ARRAY', 'NULL'], json_type(doc, ['$.t', '$.o', '$.h', '$.l', '$.c', '$.v']))
  AND list_has_all(['BIGINT', 'UBIGINT', 'NULL'], json_type(doc, '$.t[*]'))
  AND list_has_all(['DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'], flatten([
      json_type(doc, '$.o[*]'), json_type(doc, '$.h[*]'), json_type(doc, '$.l[*]'),
      json_type(doc, '$.c[*]'), json_type(doc, '$.v[*]')]))
