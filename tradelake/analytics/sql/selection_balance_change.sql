-- uses: month_selections, gold_trade_fact
WITH monthly AS (
    SELECT period, sum(if(flow = 'export', 1, -1) * fob_usd::DECIMAL(28, 6)) AS balance FROM gold_trade_fact GROUP BY period
)
SELECT selection, count(now.period)::INT AS months, round(sum(now.balance), 2)::DOUBLE AS balance_usd,
       round(sum(month_back.balance), 2)::DOUBLE AS month_back_usd,
       round(sum(year_back.balance), 2)::DOUBLE AS year_back_usd,
       (coalesce(balance_usd, 0) - month_back_usd) / nullif(abs(month_back_usd), 0) AS mom,
       (coalesce(balance_usd, 0) - year_back_usd) / nullif(abs(year_back_usd), 0) AS yoy
FROM month_selections AS selected
LEFT JOIN monthly AS now ON now.period = selected.period
LEFT JOIN monthly AS month_back ON month_back.period = selected.period - INTERVAL 1 MONTH
LEFT JOIN monthly AS year_back ON year_back.period = selected.period - INTERVAL 12 MONTH
GROUP BY selection
