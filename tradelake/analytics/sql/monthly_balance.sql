-- The trade balance and the rate of every month of the customs fact.
-- uses: gold_trade_fact
SELECT period,
       (sum(usd) FILTER (flow = 'export'))::DOUBLE AS export_usd,
       (sum(usd) FILTER (flow = 'import'))::DOUBLE AS import_usd,
       sum(if(flow = 'export', usd, -usd))::DOUBLE AS balance_usd,
       (sum(brl) FILTER (flow = 'export'))::DOUBLE AS export_brl,
       (sum(brl) FILTER (flow = 'import'))::DOUBLE AS import_brl,
       sum(if(flow = 'export', brl, -brl))::DOUBLE AS balance_brl,
       max(fx_sell) AS fx_sell
FROM (SELECT *, fob_usd::DECIMAL(28, 2) AS usd, fob_brl::DECIMAL(28, 2) AS brl FROM gold_trade_fact)
GROUP BY period
