-- uses: gold_trade_fact
SELECT *, (dense_rank() OVER (PARTITION BY period, flow ORDER BY round(fob_usd, 2) DESC))::INT AS country_rank
FROM (SELECT period, flow, country, sum(fob_usd::DECIMAL(28, 6))::DOUBLE AS fob_usd FROM gold_trade_fact GROUP BY ALL)
