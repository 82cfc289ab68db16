-- The members of the customs star, without their keys, which are the load's own choice.
SELECT dimension, member, min(if(loaded_at < DATE '2023-01-01', 1, 2)) AS first_load, count(*) AS fact_rows,
       sum(fob_usd) AS fob_usd
FROM (
    SELECT *, unnest(['country', 'product']) AS dimension, unnest([country, coalesce(concm, co_ncm, ncm)]) AS member
    FROM trade_rows
)
GROUP BY ALL
