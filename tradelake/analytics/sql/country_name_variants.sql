SELECT country,
       first(country) OVER (
           PARTITION BY trim(regexp_replace(lower(strip_accents(country)), '[\s\v\x85\pZ]+', ' ', 'g'))
           ORDER BY count(*) DESC, country
       ) AS canonical,
       count(*) AS row_count, sum(fob_usd) AS fob_usd
FROM trade_rows
GROUP BY country
QUALIFY country <> canonical
