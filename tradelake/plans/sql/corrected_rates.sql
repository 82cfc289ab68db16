-- The mean rates of the months that are ready once all corrections are merged into the history.
-- uses: silver_fx, corrected_moves, corrected_customs
SELECT period, sum(buy::DECIMAL(18, 4))::DOUBLE / count(*) AS mean_buy,
       sum(sell::DECIMAL(18, 4))::DOUBLE / count(*) AS mean_sell
FROM (
    SELECT period, buy, sell FROM silver_fx
    UNION ALL SELECT period, buy, sell FROM fx_quotes ANTI JOIN silver_fx USING (period)
)
SEMI JOIN corrected_moves USING (period) SEMI JOIN corrected_customs USING (period)
GROUP BY period
