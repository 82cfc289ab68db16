SELECT period, count(*) AS quotes, count(DISTINCT quote_date) AS quote_days,
       sum(buy::DECIMAL(18, 4))::DOUBLE / count(*) AS mean_buy,
       sum(sell::DECIMAL(18, 4))::DOUBLE / count(*) AS mean_sell
FROM fx_quotes
GROUP BY period
