SELECT period, flow, count(*) AS row_count, count(*) FILTER (nth_of_key = 1) AS distinct_keys,
       count(*) FILTER (nth_of_key = 2) AS repeated_keys, count(*) FILTER (nth_copy > 1) AS extra_copies,
       coalesce(sum(fob_usd) FILTER (nth_copy > 1), 0) AS extra_usd
FROM (
    SELECT *, row_number() OVER (PARTITION BY period, flow, country, coalesce(concm, co_ncm, ncm)) AS nth_of_key,
           row_number() OVER (PARTITION BY period, flow, country, concm, co_ncm, ncm, fob_usd, weight_kg) AS nth_copy
    FROM trade_rows
)
GROUP BY ALL
