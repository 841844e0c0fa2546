-- uses: load_candles_52wk
SELECT symbol, count(*) AS candles, count(*) FILTER (modified = TIMESTAMPTZ '2024-03-25 00:00:00+00') AS stamped,
       count(*) AS rows_52wk, sum(timestamp_52wk_count)::BIGINT AS count_sum, sum(high_52wk::DOUBLE) AS high_sum,
       sum(low_52wk::DOUBLE) AS low_sum, sum(volume_52wk_avg::DOUBLE) AS volume_avg_sum
FROM load_candles_52wk GROUP BY symbol
