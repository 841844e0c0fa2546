-- uses: usable_candle_responses, ragged_payloads
SELECT response_id, pos::INT AS pos, job_run_id, symbol, to_timestamp(coalesce(t, 0)) AS ts,
       coalesce(o, 0) AS open, coalesce(h, 0) AS high, coalesce(l, 0) AS low,
       coalesce(c, 0) AS close, coalesce(v, 0) AS volume,
       pos = max(pos) OVER (PARTITION BY response_id, coalesce(t, 0)) AS is_last
FROM (
    SELECT response_id, job_run_id, symbol, unnest(range(len(t))) AS pos,
           unnest(t) AS t, unnest(o) AS o, unnest(h) AS h, unnest(l) AS l, unnest(c) AS c, unnest(v) AS v
    FROM usable_candle_responses
    WHERE len(t) > 0 AND response_id NOT IN (SELECT response_id FROM ragged_payloads)
)
