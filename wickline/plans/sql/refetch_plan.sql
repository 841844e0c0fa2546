-- uses: candle_gaps, candle_sanity_audit, split_suspects
WITH faults AS (
    SELECT symbol, 'gap' AS cause, gap_start AS first_day, gap_end AS last_day FROM candle_gaps
    UNION SELECT symbol, 'bad day', timezone('UTC', ts)::DATE, timezone('UTC', ts)::DATE FROM candle_sanity_audit
    UNION SELECT symbol, 'split', DATE '0001-01-01', day FROM split_suspects
),
openings AS (
    SELECT DISTINCT symbol, first_day AS opening FROM faults own
    WHERE NOT EXISTS (
        FROM faults other
        WHERE other.symbol = own.symbol AND other.first_day < own.first_day AND own.first_day <= other.last_day + 7)
)
SELECT faults.symbol, epoch(opening)::BIGINT AS from_epoch, epoch(max(last_day))::BIGINT + 86399 AS to_epoch,
       count(*) FILTER (cause = 'gap') AS gaps, count(*) FILTER (cause = 'bad day') AS bad_days,
       count(*) FILTER (cause = 'split') AS splits
FROM faults ASOF JOIN openings ON faults.symbol = openings.symbol AND first_day >= opening
GROUP BY faults.symbol, opening
