-- uses: monthly_balance
SELECT * EXCLUDE (fx_sell, month_ago, year_ago),
       (coalesce(balance_usd, 0) - month_ago) / nullif(abs(month_ago), 0) AS mom,
       (coalesce(balance_usd, 0) - year_ago) / nullif(abs(year_ago), 0) AS yoy
FROM (
    SELECT *, lag(balance_usd) OVER (ORDER BY period) AS month_ago,
           lag(balance_usd, 12) OVER (ORDER BY period) AS year_ago
    FROM (
        SELECT unnest(generate_series(min(period), max(period), INTERVAL 1 MONTH))::DATE AS period FROM monthly_balance
    )
    LEFT JOIN monthly_balance USING (period)
)
