-- The customs history, with every published fetch in place of its month.
-- uses: silver_trade
SELECT period, flow, country, coalesce(concm, co_ncm, ncm) AS product_code, fob_usd, weight_kg FROM silver_trade
UNION ALL
SELECT period, flow, country, coalesce(concm, co_ncm, ncm), fob_usd, weight_kg
FROM trade_rows ANTI JOIN silver_trade USING (period)
