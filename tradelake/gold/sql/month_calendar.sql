SELECT period, strftime(period, '%Y') AS year, month(period)::INT AS month_no,
       ['jan', 'fev', 'mar', 'abr', 'mai', 'jun', 'jul', 'ago', 'set', 'out', 'nov', 'dez'][month(period)] AS month_abbr,
       strftime(period, '%Y-%m') AS year_month, (year(period) - (month(period) <= 6)::INT)::INT AS crop_year,
       count(flow) AS trade_records
FROM (
    SELECT unnest(generate_series(DATE '2019-01-01', max(loaded_at), INTERVAL 1 MONTH))::DATE AS period FROM trade_rows
)
LEFT JOIN trade_rows USING (period)
GROUP BY period
