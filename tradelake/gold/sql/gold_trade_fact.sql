-- uses: ready_rates
SELECT period, flow, country, coalesce(concm, co_ncm, ncm) AS product_code, fob_usd, weight_kg,
       round_even(mean_sell * 10000, 0) / 10000 AS fx_sell,
       round_even(fob_usd * mean_sell * 100, 0) / 100 AS fob_brl, 'Bacen API - Média Mensal' AS fx_source
FROM trade_rows JOIN ready_rates USING (period)
