-- uses: monthly_fx_mean
WITH totals AS (
    SELECT period, {flow: flow, chapter: left(coalesce(concm, co_ncm, ncm), 2)} AS series,
           round(sum(fob_usd::DECIMAL(28, 6)), 2)::DOUBLE AS amount
    FROM trade_rows
    GROUP BY ALL
), rates AS (
    SELECT period, mean_sell AS rate FROM monthly_fx_mean SEMI JOIN totals USING (period)
)
SELECT period, series.flow, series.chapter, coalesce(amount, 0) AS usd, coalesce(prior_amount, 0) AS prior_usd,
       (usd - prior_usd) * prior_rate AS usd_effect, usd * (rate - prior_rate) AS fx_effect
FROM (
    FROM totals
    FULL JOIN (SELECT (period + INTERVAL 12 MONTH)::DATE AS period, series, amount AS prior_amount FROM totals)
        USING (period, series)
)
JOIN rates USING (period)
JOIN (SELECT (period + INTERVAL 12 MONTH)::DATE AS period, rate AS prior_rate FROM rates) USING (period)
