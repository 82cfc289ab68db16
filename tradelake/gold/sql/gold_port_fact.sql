-- uses: ready_rates
SELECT period, port_id, commodity, direction, tonnes, round_even(mean_buy * 10000, 0) / 10000 AS fx_buy,
       round_even(mean_sell * 10000, 0) / 10000 AS fx_sell, 'Bacen API - Média Mensal' AS fx_source
FROM port_moves JOIN ready_rates USING (period)
