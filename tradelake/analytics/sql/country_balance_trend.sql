-- uses: gold_trade_fact
WITH balances AS (
    SELECT country, period, round(sum(if(flow = 'export', fob_usd, -fob_usd)::DECIMAL(28, 6)), 2)::DOUBLE AS balance
    FROM gold_trade_fact
    GROUP BY ALL
)
SELECT country, period, balance AS balance_usd,
       (coalesce(balance, 0) - month_ago) / nullif(abs(month_ago), 0) AS mom,
       (coalesce(balance, 0) - year_ago) / nullif(abs(year_ago), 0) AS yoy
FROM balances
FULL JOIN (SELECT country, (period + INTERVAL 1 MONTH)::DATE AS period, balance AS month_ago FROM balances)
    USING (country, period)
FULL JOIN (SELECT country, (period + INTERVAL 12 MONTH)::DATE AS period, balance AS year_ago FROM balances)
    USING (country, period)
WHERE period <= (SELECT max(period) FROM balances)
