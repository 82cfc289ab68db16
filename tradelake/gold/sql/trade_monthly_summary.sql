-- uses: gold_trade_fact
SELECT period, flow, sum(fob_usd) AS fob_usd, sum(fob_brl) AS fob_brl, max(fx_sell) AS fx_sell
FROM gold_trade_fact
GROUP BY ALL
