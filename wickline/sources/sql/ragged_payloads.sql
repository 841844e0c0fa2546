-- uses: usable_candle_responses
SELECT response_id, job_run_id, symbol, field, field_length::INT AS field_length, len(t)::INT AS t_length
FROM (
    SELECT *, unnest([1, 2, 3, 4, 5]) AS precedence,
           unnest(['open', 'high', 'low', 'close', 'volume']) AS field,
           unnest([len(o), len(h), len(l), len(c), len(v)]) AS field_length
    FROM usable_candle_responses
)
WHERE len(t) > 0 AND field_length <> len(t)
QUALIFY precedence = min(precedence) OVER (PARTITION BY response_id)
