-- The rates of the months that have port, exchange-rate and customs rows.
-- uses: monthly_fx_mean
SELECT period, mean_buy, mean_sell
FROM monthly_fx_mean SEMI JOIN port_moves USING (period) SEMI JOIN trade_rows USING (period)
