-- uses: trade_monthly_summary, published_rates
SELECT period, flow, rebuilt.fx_sell IS NOT NULL AS restated, stored.fx_sell AS old_fx_sell,
       coalesce(rebuilt.fx_sell, stored.fx_sell) AS new_fx_sell, stored.fob_brl AS old_fob_brl,
       coalesce(rebuilt.fob_brl, stored.fob_brl) AS new_fob_brl
FROM trade_monthly_summary AS stored
FULL JOIN (
    SELECT period, flow, round_even(rate * 10000, 0) / 10000 AS fx_sell,
           sum(round_even(fob_usd * rate * 100, 0) / 100) AS fob_brl
    FROM trade_rows JOIN published_rates USING (period) SEMI JOIN port_moves USING (period)
    GROUP BY period, flow, rate
) AS rebuilt USING (period, flow)
