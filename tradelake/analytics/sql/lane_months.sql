-- Customs value by lane and month.
SELECT flow, country, coalesce(concm, co_ncm, ncm) AS product_code, period, sum(fob_usd::DECIMAL(28, 6)) AS usd
FROM trade_rows
GROUP BY ALL
