-- uses: gold_trade_fact
SELECT ['year,country,chapter', 'year,country', 'year,chapter', 'year', 'country,chapter', 'country', 'chapter', 'none']
           [1 + grouping(year, country, chapter)] AS sliced_by,
       flow, year, country, chapter, count(*) AS row_count, sum(fob_usd) AS fob_usd, sum(weight_kg) AS weight_kg
FROM (SELECT *, year(period)::INT AS year, product_code[:2] AS chapter FROM gold_trade_fact)
GROUP BY flow, CUBE (year, country, chapter)
