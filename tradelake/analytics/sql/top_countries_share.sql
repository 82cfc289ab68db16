-- uses: gold_trade_fact
SELECT period, flow, country, (rank() OVER (PARTITION BY period, flow ORDER BY usd DESC))::INT AS place,
       usd::DOUBLE AS fob_usd, usd::DOUBLE / nullif(sum(usd) OVER (PARTITION BY period, flow), 0) AS share
FROM (SELECT period, flow, country, round(sum(fob_usd::DECIMAL(28, 6)), 2) AS usd FROM gold_trade_fact GROUP BY ALL)
QUALIFY place <= 10
