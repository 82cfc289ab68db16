-- uses: silver_trade
SELECT period, flow, country, origin, count(*) AS row_count, sum(fob_usd) AS fob_usd, sum(weight_kg) AS weight_kg
FROM (
    SELECT *, 'landed' AS origin FROM silver_trade
    UNION ALL BY NAME
    SELECT *, 'history' AS origin FROM trade_rows ANTI JOIN silver_trade USING (period)
)
GROUP BY ALL
