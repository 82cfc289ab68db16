-- The customs rows with a positive value and an eight-digit product code.
SELECT period, flow, country, coalesce(concm, co_ncm, ncm) AS product_code, fob_usd, weight_kg
FROM trade_rows
WHERE fob_usd > 0 AND regexp_full_match(product_code, '[0-9]{8}')
