-- uses: monthly_balance
SELECT *, (balance_usd - prior_balance_usd) / nullif(abs(prior_balance_usd), 0) AS yoy
FROM (
    SELECT year(period)::INT AS year, count(*)::INT AS months, sum(export_usd) AS export_usd,
           sum(import_usd) AS import_usd, sum(balance_usd) AS balance_usd, sum(balance_brl) AS balance_brl,
           avg(fx_sell) AS mean_fx
    FROM monthly_balance
    GROUP BY ALL
)
LEFT JOIN (
    SELECT (year(period) + 1)::INT AS year, round(sum(balance_usd), 2) AS prior_balance_usd
    FROM monthly_balance
    WHERE period + INTERVAL 12 MONTH <= (SELECT max(period) FROM monthly_balance)
    GROUP BY ALL
) USING (year)
