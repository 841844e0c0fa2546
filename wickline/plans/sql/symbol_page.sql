SELECT symbol, row_number() OVER (ORDER BY symbol) AS place, display_symbol, description
FROM stage_stocks ORDER BY symbol LIMIT 50 OFFSET 5
