-- uses: gold_trade_fact
SELECT period, flow, product_code[:2] AS chapter, sum(fob_usd) AS fob_usd, sum(weight_kg) AS weight_kg
FROM gold_trade_fact
GROUP BY ALL
