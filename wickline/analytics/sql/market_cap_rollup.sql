SELECT (3 - grouping(country) - grouping(industry))::INT AS depth, currency, country, industry,
       count(*) AS companies, sum(market_capitalization::DOUBLE) AS total_cap,
       total_cap / max(total_cap) OVER (PARTITION BY currency) AS share,
       first(symbol ORDER BY market_capitalization DESC, symbol) AS largest_symbol
FROM stage_profiles WHERE market_capitalization > 0
GROUP BY currency, ROLLUP (country, industry)
