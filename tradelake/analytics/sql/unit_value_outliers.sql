-- uses: valued_products
SELECT *, median(unit_value) OVER alike AS median_value, count(*) OVER alike AS peers
FROM (SELECT *, fob_usd / weight_kg AS unit_value FROM valued_products WHERE weight_kg > 0)
WINDOW alike AS (PARTITION BY flow, product_code, year(period))
QUALIFY peers >= 5 AND (unit_value > 20 * median_value OR unit_value < median_value / 20)
