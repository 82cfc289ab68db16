-- The mean sell rate of each month's published quotes.
-- uses: silver_fx
SELECT period, sum(sell::DECIMAL(18, 4))::DOUBLE / count(*) AS rate
FROM silver_fx
GROUP BY period
