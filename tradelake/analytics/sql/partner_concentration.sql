-- uses: valued_products
WITH partners AS (
    SELECT *, sum(usd) OVER (PARTITION BY year, flow, product_code) AS total,
           sum(usd) OVER largest_first AS reached, row_number() OVER largest_first AS place
    FROM (
        SELECT year(period)::INT AS year, flow, product_code, country, round(sum(fob_usd::DECIMAL(28, 6)), 2) AS usd
        FROM valued_products
        GROUP BY ALL
    )
    WINDOW largest_first AS (PARTITION BY year, flow, product_code ORDER BY usd DESC, country)
)
SELECT year, flow, product_code, count(*) AS partners, max(total)::DOUBLE AS total_usd,
       sum((usd::DOUBLE / total) ** 2) AS concentration, arg_min(country, place) AS top_country,
       max(usd::DOUBLE / total) AS top_share, min(place) FILTER (reached >= 0.8 * total) AS partners_for_80
FROM partners
GROUP BY ALL
