SELECT flow, country, coalesce(concm, co_ncm, ncm) AS product_code, min(loaded_at) AS first_loaded_at,
       first(period ORDER BY loaded_at, period) AS announced_period, min(period) AS first_period,
       first_period < announced_period AS backdated
FROM trade_rows
WHERE product_code IS NOT NULL
GROUP BY flow, country, product_code
