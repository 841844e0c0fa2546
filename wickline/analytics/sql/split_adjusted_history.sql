-- uses: split_suspects
SELECT symbol, ts, adjustment, open / adjustment AS open, high / adjustment AS high, low / adjustment AS low,
       close / adjustment AS close, volume * adjustment AS volume
FROM (
    SELECT candle.*, coalesce(product(factor), 1) AS adjustment
    FROM stage_candles candle
    LEFT JOIN split_suspects split ON split.symbol = candle.symbol AND split.day > timezone('UTC', candle.ts)::DATE
    GROUP BY ALL
)
