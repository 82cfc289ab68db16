-- uses: monthly_fx_mean
SELECT period, flow, count(*) AS row_count, count(*) FILTER (loaded_at >= period + INTERVAL 3 MONTH) AS late_rows,
       sum(fob_usd) AS fob_usd, sum(round_even(fob_usd * mean_sell * 100, 0) / 100) AS fob_brl
FROM trade_rows LEFT JOIN monthly_fx_mean USING (period)
GROUP BY period, flow
