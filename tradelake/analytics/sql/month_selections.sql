-- The quarters and the months of the year between the first and the last month that have facts.
-- uses: ready_rates
SELECT unnest([year(period) || '-Q' || quarter(period), strftime(period, 'M%m')]) AS selection, period
FROM (SELECT unnest(generate_series(min(period), max(period), INTERVAL 1 MONTH))::DATE AS period FROM ready_rates)
